-- with: judged_sales
SELECT in_utc(loaded_at)::DATE AS load_day, count(*) AS row_count,
       count(*) - count(sale_date) AS null_dates, count(*) - count(brand_nm) AS null_brands,
       count(*) - count(dollars) AS bad_volumes, count(*) FILTER (dollars < 0) AS negative_volumes,
       null_dates = 0 AND null_brands = 0 AS gate_passed
FROM judged_sales GROUP BY load_day
