-- Stored stock rows of December 2025 with six columns.
SELECT department, product_num, document, transaction_type, oper_day, turnover FROM stock_tx_store WHERE oper_day >= DATE '2025-12-01' AND oper_day < DATE '2026-01-01'
