-- FIFO batch balances for every day of 2025, brute force: every batch against every later day.
WITH moves AS (SELECT DISTINCT move_id, department, product_num, product_name, oper_day, turnover FROM stock_moves), daily AS (
    SELECT department, product_num, oper_day, sum(coalesce(turnover, 0)) AS net
    FROM moves WHERE oper_day <= DATE '2025-12-31' GROUP BY 1, 2, 3
), cum AS (
    SELECT *, sum(CASE WHEN net > 0 THEN net ELSE 0 END) OVER w AS receipts,
              sum(CASE WHEN net < 0 THEN -net ELSE 0 END) OVER w AS issues
    FROM daily WINDOW w AS (PARTITION BY department, product_num ORDER BY oper_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), batches AS (SELECT department, product_num, oper_day AS production_day, net AS q, receipts AS r FROM cum WHERE net > 0
), days AS (SELECT CAST(d AS DATE) AS snapshot_day FROM generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d)
), pairs AS (
    SELECT b.department, b.product_num, d.snapshot_day, b.production_day, b.q, b.r,
           coalesce((SELECT max(c.issues) FROM cum c WHERE c.department = b.department AND c.product_num = b.product_num
                     AND c.oper_day <= d.snapshot_day), 0) AS i
    FROM batches b JOIN days d ON b.production_day <= d.snapshot_day
), names AS (SELECT department, product_num, min(product_name) AS product_name FROM moves GROUP BY 1, 2
), balances AS (
    SELECT p.department, p.product_num, n.product_name, p.snapshot_day, p.production_day,
           CAST(greatest(0, least(p.q, p.r - p.i)) AS DECIMAL(18,4)) AS qty_closing
    FROM pairs p LEFT JOIN names n USING (department, product_num)
    WHERE greatest(0, least(p.q, p.r - p.i)) > 0
)
SELECT * FROM balances
