-- Counted products' balances and counts aligned by a full outer join on the batch.
WITH plan AS (SELECT department, product_num, snapshot_day AS anchor_day, production_day, qty_closing FROM lot_balances b
    WHERE EXISTS (SELECT 1 FROM stock_counts c WHERE c.department = b.department AND c.anchor_day = b.snapshot_day AND c.product_num = b.product_num))
SELECT coalesce(p.department, f.department) AS department, coalesce(p.product_num, f.product_num) AS product_num,
       coalesce(p.anchor_day, f.anchor_day) AS anchor_day, coalesce(p.production_day, f.production_day) AS production_day,
       p.qty_closing, f.count_id, f.qty_fact
FROM plan p FULL OUTER JOIN stock_counts f ON p.department = f.department AND p.product_num = f.product_num
 AND p.anchor_day = f.anchor_day AND p.production_day = f.production_day
