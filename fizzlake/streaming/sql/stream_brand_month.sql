-- with: judged_sales
SELECT brand_nm, strftime(day, '%Y-%m') AS month_period, count(*) AS row_count,
       sum_to_cents(dollars) AS total_volume
FROM judged_sales WHERE brand_nm IS NOT NULL AND day IS NOT NULL AND dollars IS NOT NULL
GROUP BY brand_nm, month_period
