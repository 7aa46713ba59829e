-- with: countable_sales
SELECT brand_nm, sum_to_cents(volume) AS total_volume,
       (rank() OVER (ORDER BY total_volume DESC))::INTEGER AS sales_rank,
       min(sale_date) AS first_sale, max(sale_date) AS last_sale,
       count(DISTINCT month_start) AS month_count, count(DISTINCT region) AS region_count
FROM countable_sales WHERE brand_nm IS NOT NULL GROUP BY brand_nm
