-- with: kept_sales
SELECT row_number() OVER (ORDER BY min(row_id)) - 1 AS date_id, day AS sale_date,
       year_no AS sale_year, month_no AS sale_month, week_no AS sale_period,
       min(row_id) AS first_row_id
FROM kept_sales GROUP BY day, year_no, month_no, week_no
