WITH RECURSIVE pairs AS (
    SELECT ce_brand_flvr, brand_nm, count(*) AS row_count FROM sales_bronze
    WHERE trim(ce_brand_flvr, ' ') <> '' AND trim(brand_nm, ' ') <> '' GROUP BY ALL
), reachable (ce_brand_flvr, other) AS (
    SELECT ce_brand_flvr, ce_brand_flvr FROM pairs
    UNION
    SELECT r.ce_brand_flvr, b.ce_brand_flvr
    FROM reachable r JOIN pairs a ON a.ce_brand_flvr = r.other JOIN pairs b USING (brand_nm)
)
SELECT ce_brand_flvr, brand_nm, group_code, count(*) OVER (PARTITION BY group_code) AS group_pairs,
       row_count
FROM pairs
JOIN (SELECT ce_brand_flvr, min(other) AS group_code FROM reachable GROUP BY ALL)
USING (ce_brand_flvr)
