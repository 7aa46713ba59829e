-- with: countable_sales
SELECT month_start,
       (3 - grouping(region) - grouping(trade_group) - grouping(brand_nm))::INTEGER AS detail_level,
       region, trade_group, brand_nm, count(*) AS row_count, sum_to_cents(volume) AS total_volume
FROM countable_sales WHERE sale_date IS NOT NULL
GROUP BY month_start, ROLLUP (region, trade_group, brand_nm)
