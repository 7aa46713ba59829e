-- with: countable_sales
SELECT region, month_start,
       (row_number() OVER (
           PARTITION BY region, month_start ORDER BY sum_to_cents(volume) DESC, trade_group
       ))::INTEGER AS sales_rank,
       trade_group, sum_to_cents(volume) AS total_volume
FROM countable_sales WHERE COLUMNS(['region', 'sale_date', 'trade_group']) IS NOT NULL
GROUP BY region, month_start, trade_group QUALIFY sales_rank <= 3
