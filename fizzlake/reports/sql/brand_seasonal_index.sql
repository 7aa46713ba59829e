-- with: brand_month_totals
WITH brands AS (
    SELECT brand_nm, sum_to_cents(total_volume) / count(*) AS overall_mean
    FROM brand_month_totals GROUP BY brand_nm
)
SELECT brand_nm, month(month_start)::INTEGER AS month_no, count(*) AS year_count,
       sum_to_cents(total_volume) / count(*) AS mean_volume,
       CASE WHEN overall_mean > 0 THEN mean_volume / overall_mean END AS seasonal_index
FROM brand_month_totals JOIN brands USING (brand_nm) GROUP BY brand_nm, month_no, overall_mean
