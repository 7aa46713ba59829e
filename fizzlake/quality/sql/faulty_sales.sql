-- Raw sales with the list of cleaning rules that each breaks.
-- with: judged_sales
SELECT *,
       list_where(
           ['null_sale_date', 'null_brand_nm', 'null_btlr_org_lvl_c_desc', 'null_chnl_group',
            'null_volume', 'bad_volume', 'bad_date'],
           [sale_date IS NULL, brand_nm IS NULL, btlr_org_lvl_c_desc IS NULL, chnl_group IS NULL,
            volume IS NULL, volume IS NOT NULL AND dollars IS NULL,
            sale_date IS NOT NULL AND day IS NULL]) AS faults
FROM judged_sales
