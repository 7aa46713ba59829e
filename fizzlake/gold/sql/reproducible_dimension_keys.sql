-- with: sale_labels
SELECT dim_name,
       (row_number() OVER (PARTITION BY dim_name ORDER BY label NULLS FIRST) - 1)::INTEGER
           AS member_key,
       label
FROM (SELECT DISTINCT dim_name, label FROM sale_labels)
