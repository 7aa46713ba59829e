-- with: landing_to_bronze
SELECT * FROM landing_to_bronze
