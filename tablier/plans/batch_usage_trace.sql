WITH m AS (
    SELECT DISTINCT move_id, department, product_num, oper_day, nullif(document, '') AS document, transaction_type, turnover
    FROM stock_moves WHERE turnover <> 0
), made AS (
    SELECT department, product_num, oper_day AS production_day, sum(turnover) AS qty
    FROM m WHERE turnover > 0 GROUP BY 1, 2, 3
), b AS (
    SELECT *, sum(qty) OVER (PARTITION BY department, product_num ORDER BY production_day) AS upto FROM made
), i AS (
    SELECT m.*, -turnover AS wanted, coalesce(b.upto, 0) AS made,
           sum(-turnover) OVER (PARTITION BY m.department, m.product_num ORDER BY oper_day, move_id) AS asked
    FROM m ASOF LEFT JOIN b ON b.department = m.department AND b.product_num = m.product_num AND m.oper_day >= b.production_day
    WHERE turnover < 0
), s AS (
    SELECT *, asked + least(0, min(made - asked) OVER (PARTITION BY department, product_num ORDER BY oper_day, move_id)) AS served FROM i
), t AS (
    SELECT *, coalesce(lag(served) OVER (PARTITION BY department, product_num ORDER BY oper_day, move_id), 0) AS served_before FROM s
)
SELECT department, product_num, production_day, move_id, t.oper_day, document, transaction_type,
       CAST(least(b.upto, served) - greatest(b.upto - b.qty, served_before) AS DECIMAL(18,4)) AS used_qty
FROM t JOIN b USING (department, product_num)
WHERE least(b.upto, served) > greatest(b.upto - b.qty, served_before)
UNION ALL
SELECT department, product_num, NULL, move_id, oper_day, document, transaction_type, CAST(wanted - (served - served_before) AS DECIMAL(18,4))
FROM t WHERE wanted > served - served_before
