-- First ten stored stock rows of [2025-12-25, 2026-01-01) by day, restaurant, product, document, type (NULL last).
SELECT CAST(row_number() OVER (ORDER BY oper_day NULLS LAST, department COLLATE "C" NULLS LAST, product_num COLLATE "C" NULLS LAST,
                              document COLLATE "C" NULLS LAST, transaction_type COLLATE "C" NULLS LAST) AS INTEGER) AS rank,
       oper_day, department, product_num, product_name, document, transaction_type, turnover
FROM stock_tx_store WHERE oper_day >= DATE '2025-12-25' AND oper_day < DATE '2026-01-01'
ORDER BY rank LIMIT 10
