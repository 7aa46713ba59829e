-- with: countable_sales
SELECT *, (rank() OVER (ORDER BY total_volume DESC))::INTEGER AS sales_rank,
       total_volume / nullif(round(sum(total_volume) OVER (), 2), 0) AS volume_share
FROM (
    SELECT region, sum_to_cents(volume) AS total_volume
    FROM countable_sales WHERE region IS NOT NULL GROUP BY region
)
