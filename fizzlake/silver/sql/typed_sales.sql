-- with: judged_sales
SELECT row_id, day AS sale_date, year_no AS sale_year, month_no AS sale_month,
       week_no AS sale_period, dollars AS volume, dollars < 0 AS is_negative,
       strftime(day, '%Y-%m') AS month_period
FROM judged_sales
