-- with: faulty_sales
WITH placed AS (
    SELECT date_trunc('month', in_utc(loaded_at))::DATE AS load_month,
           btlr_org_lvl_c_desc AS region, load_id, faults,
           count(*) OVER (PARTITION BY load_month, region) AS total_rows
    FROM faulty_sales
)
SELECT load_month, region, reason, count(*) AS bad_rows, count(DISTINCT load_id) AS bad_loads,
       total_rows, bad_rows / total_rows AS bad_share
FROM (SELECT *, unnest(faults) AS reason FROM placed)
GROUP BY load_month, region, reason, total_rows
