-- with: countable_sales
WITH quartiles AS (
    SELECT brand_nm, list(volume ORDER BY volume)[(count(*) + 3) // 4] AS q1,
           list(volume ORDER BY volume)[(3 * count(*) + 3) // 4] AS q3
    FROM countable_sales GROUP BY brand_nm
)
SELECT brand_nm, sale_date, region, volume, round(q1 - 3 * (q3 - q1), 2) AS lower_fence,
       round(q3 + 3 * (q3 - q1), 2) AS upper_fence
FROM countable_sales JOIN quartiles USING (brand_nm)
WHERE volume < lower_fence OR volume > upper_fence
