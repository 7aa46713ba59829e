-- with: countable_sales
SELECT brand_nm, sale_year, sale_month,
       CASE WHEN sale_month BETWEEN 1 AND 12 THEN monthname(make_date(2000, sale_month, 1)) END
           AS month_name,
       sum_to_cents(volume) AS total_volume
FROM countable_sales
WHERE COLUMNS(['brand_nm', 'sale_date', 'sale_year', 'sale_month']) IS NOT NULL
GROUP BY brand_nm, sale_year, sale_month
