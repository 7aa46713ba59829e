-- with: landed_values
SELECT * EXCLUDE (line_no)
FROM (SELECT file_id, line_no, name, text FROM landed_values WHERE contains(table_name, 'sales'))
PIVOT (max(text) FOR name IN (
    'sale_date', 'sale_year', 'sale_month', 'sale_period', 'ce_brand_flvr', 'brand_nm', 'pkg_cat',
    'pkg_cat_desc', 'tsr_pckg_nm', 'btlr_org_lvl_c_desc', 'chnl_group', 'trade_chnl_desc', 'volume'
))
