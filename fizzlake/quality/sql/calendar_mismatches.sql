-- with: judged_sales
SELECT * FROM (
    SELECT row_id, unnest(['sale_year', 'sale_month', 'sale_period']) AS column_name,
           unnest([sale_year, sale_month, sale_period]) AS raw_value,
           unnest([year(day), month(day), (day(day) - 1) // 7 + 1])::INTEGER AS expected_value
    FROM judged_sales WHERE day IS NOT NULL
)
WHERE as_integer(raw_value) IS DISTINCT FROM expected_value
