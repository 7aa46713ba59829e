-- with: countable_sales
SELECT DISTINCT ON (region) region, brand_nm, sum_to_cents(volume) AS total_volume
FROM countable_sales WHERE region IS NOT NULL AND brand_nm IS NOT NULL
GROUP BY region, brand_nm ORDER BY total_volume, brand_nm
