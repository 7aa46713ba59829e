-- with: sale_labels
WITH members AS (
    SELECT dim_name, label, count(*) FILTER (processed_at < '2024-01-01') AS first_run_facts,
           count(*) AS fact_rows, CASE WHEN first_run_facts > 0 THEN 1 ELSE 2 END AS first_run
    FROM sale_labels GROUP BY dim_name, label
)
SELECT dim_name, label,
       (row_number() OVER (PARTITION BY dim_name ORDER BY first_run, label NULLS FIRST) - 1)
           ::INTEGER AS member_key,
       first_run, first_run_facts, fact_rows
FROM members QUALIFY label IS NOT NULL
