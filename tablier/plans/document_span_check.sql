-- Stock documents (department, product, document, type) whose postings fall on more than one day.
WITH m AS (SELECT DISTINCT * FROM stock_moves WHERE document IS NOT NULL AND document <> '')
SELECT department, product_num, document, transaction_type, min(oper_day) AS first_day, max(oper_day) AS last_day,
       count(DISTINCT oper_day) AS days, sum(coalesce(turnover, 0)) AS turnover
FROM m GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT oper_day) > 1
