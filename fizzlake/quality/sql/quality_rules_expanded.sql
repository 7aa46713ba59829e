WITH layers AS (
    SELECT table_name, unnest(['bronze', 'silver', 'gold']) AS layer,
           unnest([data_quality_rules.bronze, data_quality_rules.silver, data_quality_rules.gold])
               AS texts
    FROM control_items
), texts AS (SELECT DISTINCT table_name, layer, unnest(texts) AS rule_text FROM layers)
SELECT *,
       CASE WHEN regexp_full_match(trim(rule_text, ' '),
                     'ColumnCount > [0-9]+|IsComplete "[^"]+"|ColumnDataType "[^"]+" = "[^"]+"')
            THEN split_part(trim(rule_text, ' '), ' ', 1) ELSE 'unknown' END AS rule_type,
       CASE WHEN rule_type IN ('IsComplete', 'ColumnDataType')
            THEN lower(split_part(rule_text, '"', 2)) END AS column_name,
       CASE rule_type WHEN 'ColumnCount' THEN regexp_extract(rule_text, '[0-9]+')
                      WHEN 'ColumnDataType' THEN split_part(rule_text, '"', 4) END AS argument
FROM texts WHERE rule_text IS NOT NULL
