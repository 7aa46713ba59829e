-- Each brand's total in each calendar month with sales.
-- with: countable_sales
SELECT brand_nm, month_start, sum_to_cents(volume) AS total_volume
FROM countable_sales WHERE brand_nm IS NOT NULL AND sale_date IS NOT NULL
GROUP BY brand_nm, month_start
