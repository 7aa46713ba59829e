-- with: lowest_brand_per_region
SELECT brand_nm, count(*) AS region_count,
       (SELECT count(*) FROM lowest_brand_per_region) AS all_regions,
       first(region ORDER BY total_volume DESC, region) AS best_region,
       max(total_volume) AS best_volume
FROM lowest_brand_per_region GROUP BY brand_nm
