-- The distinct usable rows of each landed sales file, with their volume as a number.
-- with: landing_to_bronze
SELECT DISTINCT *, as_number(volume) AS dollars FROM landing_to_bronze
WHERE as_date(sale_date) IS NOT NULL AND as_number(volume) IS NOT NULL
  AND brand_nm IS NOT NULL AND btlr_org_lvl_c_desc IS NOT NULL AND chnl_group IS NOT NULL
