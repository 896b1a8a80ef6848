-- Batches counted more than once, NULL matching NULL.
SELECT department, product_num, anchor_day, production_day, count(*) AS entries, min(qty_fact) AS qty_min,
       max(qty_fact) AS qty_max, min(entered_at) AS first_entered, max(entered_at) AS last_entered
FROM stock_counts GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
