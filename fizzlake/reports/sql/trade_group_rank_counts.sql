-- with: top_trade_groups_per_region
SELECT trade_group, sales_rank, count(*) AS region_count,
       count(*) = (SELECT count(DISTINCT region) FROM top_trade_groups_per_region) AS in_all_regions
FROM top_trade_groups_per_region GROUP BY trade_group, sales_rank
