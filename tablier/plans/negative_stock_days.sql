-- Posting days on which a product's running stock over all postings so far is below zero.
WITH m AS (SELECT DISTINCT * FROM stock_moves),
d AS (SELECT department, product_num, oper_day, sum(coalesce(turnover, 0)) AS net FROM m GROUP BY 1, 2, 3),
b AS (SELECT *, sum(net) OVER (PARTITION BY department, product_num ORDER BY oper_day) AS balance FROM d)
SELECT department, product_num, oper_day, CAST(balance AS DECIMAL(18,4)) AS balance FROM b WHERE balance < 0
