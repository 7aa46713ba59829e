-- with: brand_month_totals
SELECT m.*, p.total_volume AS previous_volume,
       round(m.total_volume - p.total_volume, 2) AS volume_change,
       volume_change / nullif(abs(p.total_volume), 0) AS growth_rate, volume_change > 0 AS grew
FROM brand_month_totals m LEFT JOIN brand_month_totals p
  ON p.brand_nm = m.brand_nm AND p.month_start + INTERVAL 1 MONTH = m.month_start
