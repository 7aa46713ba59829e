-- Every non-empty line of every file with its unquoted fields; null if a quote isn't closed.
WITH files AS (
    SELECT file_id,
           CASE WHEN contains(table_name, 'sales') THEN chr(9) ELSE ',' END AS separator,
           [l FOR l IN regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n')
              IF l <> ''] AS lines
    FROM landing_files
), numbered AS (
    SELECT file_id, separator, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line,
           replace('("(?:[^"]|"")*"(?:[^";][^;]*)?|[^";][^;]*|);', ';', separator) AS field
    FROM files
)
SELECT file_id, line_no, line,
       CASE WHEN NOT contains(line, '"') THEN string_split(line, separator)
            WHEN regexp_full_match(line || separator, '(?:' || field || ')*') THEN
                [CASE WHEN starts_with(f, '"')
                      THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)"', 1), '""', '"')
                           || regexp_replace(f, '^"(?:[^"]|"")*"', '')
                      ELSE f END
                 FOR f IN regexp_extract_all(line || separator, field, 1)]
       END AS fields
FROM numbered
