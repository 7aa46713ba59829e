-- with: landed_headers
SELECT file_id, len(found)::INTEGER AS column_count,
       coalesce(array_to_string(list_sort([n FOR n IN declared IF n NOT IN found]), ','), '')
           AS missing_columns,
       coalesce(array_to_string(
           list_sort(list_distinct([n FOR n IN found IF n <> '' AND n NOT IN declared])), ','), '')
           AS added_columns,
       found = declared AS conforms
FROM (
    SELECT file_id, coalesce(names, []) AS found,
           ['sale_date', 'sale_year', 'sale_month', 'sale_period', 'ce_brand_flvr', 'brand_nm',
            'pkg_cat', 'pkg_cat_desc', 'tsr_pckg_nm', 'btlr_org_lvl_c_desc', 'chnl_group',
            'trade_chnl_desc', 'volume'] AS declared
    FROM landed_headers WHERE contains(table_name, 'sales')
)
