-- The 2025 stock rollup under the stored table's quantity column (turnover).
WITH moves AS (
    SELECT DISTINCT move_id, department, product_num, nullif(document, '') AS document, transaction_type, oper_day,
           product_name, product_type, measure_unit, turnover
    FROM stock_moves WHERE filter_day >= DATE '2025-01-01' AND filter_day < DATE '2026-01-01'
), keyed AS (
    SELECT *, CASE WHEN document IS NULL THEN oper_day END AS day_key,
           row_number() OVER (PARTITION BY department, product_num, document, transaction_type,
                              CASE WHEN document IS NULL THEN oper_day END ORDER BY move_id) AS rn
    FROM moves
), rollup AS (
    SELECT department, product_num, document, transaction_type, max(oper_day) AS oper_day,
           max(CASE WHEN rn = 1 THEN product_name END) AS product_name,
           max(CASE WHEN rn = 1 THEN product_type END) AS product_type,
           max(CASE WHEN rn = 1 THEN measure_unit END) AS measure_unit,
           sum(coalesce(turnover, 0)) AS turnover, day_key
    FROM keyed GROUP BY department, product_num, document, transaction_type, day_key
)
SELECT department, product_num, document, transaction_type, oper_day, product_name, product_type, measure_unit, turnover FROM rollup
