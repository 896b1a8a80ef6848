-- The seven days before 2026-01-01 rolled up and merged into stock_tx_store.
WITH moves AS (
    SELECT DISTINCT move_id, department, product_num, nullif(document, '') AS document, transaction_type, oper_day,
           product_name, product_type, measure_unit, turnover
    FROM stock_moves WHERE filter_day >= DATE '2025-12-25' AND filter_day < DATE '2026-01-01'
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
), merged AS (
    SELECT coalesce(r.department, s.department) AS department, coalesce(r.product_num, s.product_num) AS product_num,
           CASE WHEN r.department IS NOT NULL THEN r.document ELSE s.document END AS document,
           coalesce(r.transaction_type, s.transaction_type) AS transaction_type,
           CASE WHEN r.department IS NOT NULL THEN r.oper_day ELSE s.oper_day END AS oper_day,
           CASE WHEN r.department IS NOT NULL THEN r.product_name ELSE s.product_name END AS product_name,
           CASE WHEN r.department IS NOT NULL THEN r.product_type ELSE s.product_type END AS product_type,
           CASE WHEN r.department IS NOT NULL THEN r.measure_unit ELSE s.measure_unit END AS measure_unit,
           CASE WHEN r.department IS NOT NULL THEN r.turnover ELSE s.turnover END AS turnover,
           CASE WHEN r.department IS NOT NULL THEN TIMESTAMP '2026-01-01 00:00:00' ELSE s.updated_at END AS updated_at
    FROM rollup r FULL OUTER JOIN (SELECT *, CASE WHEN document IS NULL THEN oper_day END AS day_key FROM stock_tx_store) s
      ON r.department IS NOT DISTINCT FROM s.department AND r.product_num IS NOT DISTINCT FROM s.product_num
     AND r.document IS NOT DISTINCT FROM s.document AND r.transaction_type IS NOT DISTINCT FROM s.transaction_type
     AND r.day_key IS NOT DISTINCT FROM s.day_key
)
SELECT * FROM merged
