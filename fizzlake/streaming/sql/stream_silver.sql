-- with: bronze_to_silver
SELECT * EXCLUDE (row_id) FROM bronze_to_silver
