-- Rows of each input of the discrepancy rebuild.
SELECT 'lot_balances' AS table_name, count(*) AS rows FROM lot_balances UNION ALL SELECT 'stock_counts', count(*) FROM stock_counts UNION ALL SELECT 'prep_items', count(*) FROM prep_items
