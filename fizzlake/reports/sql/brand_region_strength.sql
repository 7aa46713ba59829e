-- with: countable_sales
WITH sales AS (SELECT * FROM countable_sales WHERE brand_nm IS NOT NULL AND region IS NOT NULL),
pairs AS (SELECT brand_nm, region, sum_to_cents(volume) AS sold FROM sales GROUP BY ALL),
regions AS (SELECT region, sum_to_cents(volume) AS region_volume FROM sales GROUP BY ALL),
grid AS (
    SELECT brand_nm, sum_to_cents(volume) AS brand_volume,
           (SELECT sum_to_cents(volume) FROM sales) AS all_volume,
           unnest((SELECT list(region) FROM regions)) AS region
    FROM sales GROUP BY brand_nm
)
SELECT brand_nm, region, sold IS NOT NULL AS is_present, coalesce(sold, 0) AS total_volume,
       total_volume / nullif(region_volume, 0) AS region_share,
       brand_volume / nullif(all_volume, 0) AS overall_share,
       region_share / nullif(overall_share, 0) AS strength_index
FROM grid JOIN regions USING (region) LEFT JOIN pairs USING (brand_nm, region)
