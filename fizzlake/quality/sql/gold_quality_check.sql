-- with: silver_to_gold
WITH present AS (
    SELECT count(*) AS total_rows,
           unnest([('fact', 'IsComplete', 'volume', count(volume)),
                   ('fact', 'IsComplete', 'date_key', count(sale_date)),
                   ('fact', 'IsComplete', 'brand_key', count(brand_nm)),
                   ('fact', 'ColumnDataType', 'volume', count(*)),
                   ('wide', 'IsComplete', 'sale_date', count(sale_date)),
                   ('wide', 'IsComplete', 'brand_nm', count(brand_nm)),
                   ('wide', 'IsComplete', 'trade_group_desc', count(trade_group_desc)),
                   ('wide', 'IsComplete', 'btlr_org_lvl_c_desc', count(btlr_org_lvl_c_desc)),
                   ('wide', 'ColumnDataType', 'volume', count(*))]) AS rule
    FROM silver_to_gold
)
SELECT rule[1] AS rule_set, rule[2] AS rule_type, rule[3] AS column_name, total_rows,
       total_rows - rule[4] AS failing_rows, rule[4] = total_rows AS passed,
       min(rule[4]) OVER (PARTITION BY rule[1]) = total_rows AS gate_passed
FROM present
