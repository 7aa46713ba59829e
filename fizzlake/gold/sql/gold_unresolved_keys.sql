WITH facts AS (
    SELECT date_trunc('month', in_utc(processed_timestamp))::DATE AS processed_month, volume,
           [sale_date IS NULL OR sale_year IS NULL OR sale_month IS NULL, brand_nm IS NULL,
            trade_group_desc IS NULL, btlr_org_lvl_c_desc IS NULL] AS gaps
    FROM sales_silver
), checks AS (
    SELECT *, unnest(['time', 'brand', 'trade_group', 'region', 'any']) AS dim_name,
           unnest(list_append(gaps, list_bool_or(gaps))) AS is_unresolved
    FROM facts
)
SELECT processed_month, dim_name, count(*) AS fact_rows,
       count(*) FILTER (is_unresolved) AS unresolved_rows, sum_to_cents(lost) AS unresolved_volume
FROM (SELECT *, CASE WHEN is_unresolved THEN volume END AS lost FROM checks)
GROUP BY processed_month, dim_name
