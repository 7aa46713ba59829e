-- with: countable_sales
WITH months AS (
    SELECT brand_nm, region, sum_to_cents(volume) AS total_volume,
           date_diff('month', min(month_start) OVER (PARTITION BY brand_nm, region), month_start)
               AS age
    FROM countable_sales WHERE COLUMNS(['brand_nm', 'region', 'sale_date']) IS NOT NULL
    GROUP BY brand_nm, region, month_start
)
SELECT brand_nm, region, count(*) AS month_count,
       CASE WHEN count(*) > 1 THEN regr_slope(total_volume, age) END AS slope,
       CASE WHEN count(*) > 1 THEN regr_intercept(total_volume, age) END AS intercept
FROM months GROUP BY brand_nm, region
