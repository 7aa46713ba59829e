-- with: faulty_sales
WITH steps (step_no, step_name) AS (
    VALUES (1, 'duplicates'), (2, 'null_sale_date'), (3, 'null_brand_nm'),
           (4, 'null_btlr_org_lvl_c_desc'), (5, 'null_chnl_group'), (6, 'null_volume'),
           (7, 'bad_volume'), (8, 'bad_date')
), fates AS (
    SELECT coalesce(step_no, 9) AS removed_in
    FROM faulty_sales LEFT JOIN steps
      ON step_name = CASE WHEN row_id <> kept_row_id THEN 'duplicates' ELSE faults[1] END
)
SELECT step_no, step_name,
       (SELECT count(*) FROM fates WHERE removed_in >= step_no) AS rows_in,
       (SELECT count(*) FROM fates WHERE removed_in = step_no) AS rows_removed,
       (SELECT count(*) FROM fates WHERE removed_in > step_no) AS rows_out
FROM steps
