-- with: faulty_sales
SELECT row_id, load_id, sale_date, volume, array_to_string(faults, ',') AS reasons
FROM faulty_sales WHERE NOT is_usable
