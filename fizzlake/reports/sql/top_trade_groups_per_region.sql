-- with: countable_sales
SELECT region,
       (row_number() OVER (PARTITION BY region ORDER BY sum_to_cents(volume) DESC, trade_group))
           ::INTEGER AS sales_rank,
       trade_group, sum_to_cents(volume) AS total_volume
FROM countable_sales WHERE region IS NOT NULL AND trade_group IS NOT NULL
GROUP BY region, trade_group QUALIFY sales_rank <= 3
