-- with: landed_headers
SELECT *, standard_name = '' OR count(*) OVER (PARTITION BY file_id, standard_name) > 1
          AS is_conflict
FROM (
    SELECT file_id, generate_subscripts(names, 1)::INTEGER AS field_no,
           unnest(raw_names) AS raw_name, unnest(names) AS standard_name
    FROM landed_headers
)
