SELECT row_id, nullif(COLUMNS(* EXCLUDE (row_id, load_id, loaded_at)), '') FROM sales_bronze
