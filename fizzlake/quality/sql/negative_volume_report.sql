-- with: countable_sales
SELECT brand_nm, region, count(*) AS row_count, count(returned) AS negative_rows,
       sum_to_cents(sold) AS gross_volume, sum_to_cents(returned) AS negative_volume,
       sum_to_cents(volume) AS net_volume, negative_rows / row_count AS negative_share
FROM (
    SELECT *, CASE WHEN volume > 0 THEN volume END AS sold,
           CASE WHEN volume < 0 THEN volume END AS returned
    FROM countable_sales
)
GROUP BY brand_nm, region
