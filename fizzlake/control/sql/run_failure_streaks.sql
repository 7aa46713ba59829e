WITH runs AS (
    SELECT DISTINCT update_id, table_name, layer, processing_status,
           in_utc(last_processed) AS ran_at
    FROM status_updates
), ordered AS (
    SELECT *, row_number() OVER job AS run_no, lead(ran_at) OVER job AS next_run_at
    FROM runs WINDOW job AS (PARTITION BY table_name, layer ORDER BY ran_at, update_id)
), failures AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY table_name, layer ORDER BY run_no) AS streak
    FROM ordered WHERE processing_status = 'failed'
)
SELECT arg_min(update_id, run_no) AS first_update_id, table_name, layer, min(ran_at) AS started_at,
       count(*) AS failed_runs, arg_max_null(next_run_at, run_no) AS recovered_at
FROM failures GROUP BY table_name, layer, streak HAVING count(*) >= 2
