-- Stored balances of every counted (restaurant, day, product).
SELECT department, snapshot_day, product_num, product_name, production_day, qty_closing FROM lot_balances b WHERE EXISTS (SELECT 1 FROM stock_counts c WHERE c.department = b.department AND c.anchor_day = b.snapshot_day AND c.product_num = b.product_num)
