-- with: judged_sales
WITH taken AS (
    SELECT *, CASE WHEN in_utc(loaded_at) < '2025-07-01' THEN 1 ELSE 2 END AS taken_in
    FROM judged_sales
), written AS (SELECT DISTINCT taken_in, kept_row_id, dollars FROM taken WHERE is_usable)
SELECT run_no,
       (SELECT count(DISTINCT load_id) FROM taken WHERE taken_in = run_no) AS loads_read,
       (SELECT count(*) FROM taken WHERE taken_in = run_no) AS rows_read,
       (SELECT count(*) FROM written WHERE taken_in = run_no) AS rows_written,
       (SELECT count(*) FROM written WHERE taken_in <= run_no) AS table_rows,
       (SELECT sum_to_cents(dollars) FROM written WHERE taken_in <= run_no) AS table_volume
FROM (VALUES (1), (2), (3)) runs (run_no)
