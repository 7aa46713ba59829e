SELECT (row_number() OVER (
           ORDER BY sale_date NULLS FIRST, sale_year NULLS FIRST, sale_month NULLS FIRST
       ) - 1)::INTEGER AS date_key,
       sale_date, sale_year, sale_month, day(sale_date)::INTEGER AS day_of_month,
       CASE WHEN sale_month BETWEEN 1 AND 12 THEN (sale_month + 2) // 3 END AS quarter_no,
       CASE WHEN sale_month BETWEEN 1 AND 12 THEN monthname(make_date(2000, sale_month, 1)) END
           AS month_name,
       (dayofweek(sale_date) + 1)::INTEGER AS day_of_week, dayname(sale_date) AS day_name
FROM (SELECT DISTINCT sale_date, sale_year, sale_month FROM sales_silver)
