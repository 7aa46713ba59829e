-- with: stored_star_answers
SELECT min(total_volume) AS min_volume, max(total_volume) AS max_volume,
       max(sale_month) AS max_month
FROM stored_star_answers WHERE question = 'brand_month'
