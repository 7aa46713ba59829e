-- with: silver_to_gold
SELECT * FROM silver_to_gold
