-- with: judged_sales
SELECT * FROM judged_sales WHERE is_usable AND row_id = kept_row_id
