-- with: judged_sales
SELECT row_id, load_id, kept_row_id, load_id = arg_min(load_id, row_id) OVER copies AS same_load,
       count(*) OVER copies AS copy_count
FROM judged_sales WINDOW copies AS (PARTITION BY kept_row_id) QUALIFY row_id <> kept_row_id
