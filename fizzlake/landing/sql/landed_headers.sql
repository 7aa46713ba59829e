-- Every file with the standard names of its header, and the reason if it is rejected whole.
-- with: landed_text
SELECT f.file_id, f.table_name, f.landed_at, t.fields AS raw_names,
       [CASE WHEN n IN ('date', 'year', 'month', 'period') THEN 'sale_' || n ELSE n END
        FOR n IN [trim(regexp_replace(regexp_replace(lower(r), '[ -]', '_', 'g'),
                                      '[^\pL\pN_]', '', 'g'), '_') FOR r IN t.fields]] AS names,
       CASE WHEN names IS NULL THEN 'no_header'
            WHEN list_contains(names, '') OR list_unique(names) < len(names) THEN 'bad_header'
       END AS reason
FROM landing_files f
LEFT JOIN landed_text t ON t.file_id = f.file_id AND t.line_no = 1
