SELECT *, failing_rows = 0 AS passed, max(failing_rows) OVER () = 0 AS gate_passed
FROM (
    SELECT unnest(['ColumnCount', 'IsComplete', 'IsComplete']) AS rule_type,
           unnest(['*', 'sale_date', 'brand_nm']) AS column_name, count(*) AS total_rows,
           count(*) - unnest([count(*), count(sale_date), count(brand_nm)]) AS failing_rows
    FROM sales_bronze
)
