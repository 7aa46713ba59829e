WITH item AS (SELECT * FROM control_items WHERE table_name = 'sales_data'),
-- with: judged_sales
cells AS (
    SELECT row_id, name, text
    FROM (
        SELECT s.* FROM judged_sales s, item
        WHERE row_id = kept_row_id OR NOT item.quality_rules.remove_duplicates
    )
    UNPIVOT INCLUDE NULLS (text FOR name IN (
        sale_date, sale_year, sale_month, sale_period, ce_brand_flvr, brand_nm, pkg_cat,
        pkg_cat_desc, tsr_pckg_nm, btlr_org_lvl_c_desc, chnl_group, trade_chnl_desc, volume
    ))
), settings AS (
    SELECT name,
           [m.target_type FOR m IN schema_mapping IF lower(m.column_name) = name
               AND m.target_type IN ('integer', 'double', 'date', 'timestamp')][1] AS kind,
           name IN [lower(n) FOR n IN quality_rules.critical_columns] AS is_critical,
           name IN [lower(n) FOR n IN coalesce(partition_keys, partition_columns)] AS is_partition
    FROM (
        SELECT *, unnest([
            'sale_date', 'sale_year', 'sale_month', 'sale_period', 'ce_brand_flvr', 'brand_nm',
            'pkg_cat', 'pkg_cat_desc', 'tsr_pckg_nm', 'btlr_org_lvl_c_desc', 'chnl_group',
            'trade_chnl_desc', 'volume']) AS name
        FROM item
    )
), kept AS (
    SELECT name,
           CASE kind WHEN 'integer' THEN as_integer(text) IS NULL
                     WHEN 'double' THEN as_number(text) IS NULL
                     WHEN 'date' THEN as_date(text) IS NULL
                     WHEN 'timestamp' THEN as_date(text) IS NULL
                         AND try_strptime(text, '%Y-%m-%d %H:%M:%S') IS NULL
                     ELSE text IS NULL END AS is_null
    FROM cells JOIN settings USING (name)
    QUALIFY bool_or(is_critical AND text IS NULL) OVER (PARTITION BY row_id) IS NOT TRUE
)
SELECT name AS column_name, replace(coalesce(kind, 'string'), 'integer', 'int') AS data_type,
       is_partition IS TRUE AS is_partition, count(*) FILTER (is_null) AS null_count,
       count(is_null) AS record_count
FROM settings LEFT JOIN kept USING (name) GROUP BY ALL
