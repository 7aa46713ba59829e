-- with: brand_month_growth
WITH streaks AS (
    SELECT *, count(*) FILTER (grew IS NOT TRUE) OVER (PARTITION BY brand_nm ORDER BY month_start)
              AS streak_no
    FROM brand_month_growth
)
SELECT brand_nm, count(*) AS month_count, min(total_volume) AS min_volume,
       max(total_volume) AS max_volume,
       first(month_start ORDER BY total_volume DESC, month_start) AS best_month,
       max(streak) AS longest_streak, count(*) > 1 AND max(streak_no) = 1 AS steady_growth
FROM (SELECT *, count(*) OVER (PARTITION BY brand_nm, streak_no) - 1 AS streak FROM streaks)
GROUP BY brand_nm
