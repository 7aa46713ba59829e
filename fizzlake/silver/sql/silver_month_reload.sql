-- with: bronze_to_silver
SELECT sale_year, sale_month, was_replaced, count(*) AS row_count,
       sum_to_cents(volume) AS total_volume
FROM (
    SELECT sale_year, sale_month, volume, false AS was_replaced FROM sales_silver
    UNION ALL
    SELECT sale_year, sale_month, volume, true FROM bronze_to_silver
    WHERE sale_year = 2024 AND sale_month BETWEEN 10 AND 12
)
GROUP BY sale_year, sale_month, was_replaced
QUALIFY was_replaced = max(was_replaced) OVER (PARTITION BY sale_year, sale_month)
