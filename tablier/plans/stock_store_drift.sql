-- Stored stock rows of 2025 that a full reload of the year would change: missing, stale or orphan.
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
), s AS (
    SELECT *, CASE WHEN document IS NULL THEN oper_day END AS day_key FROM stock_tx_store
), j AS (
    SELECT f.department AS f_dep, f.product_num AS f_num, s.department AS s_dep, s.product_num AS s_num,
           coalesce(f.department, s.department) AS department, coalesce(f.product_num, s.product_num) AS product_num,
           CASE WHEN f.department IS NOT NULL OR f.product_num IS NOT NULL THEN f.document ELSE s.document END AS document,
           CASE WHEN f.department IS NOT NULL OR f.product_num IS NOT NULL THEN f.transaction_type ELSE s.transaction_type END AS transaction_type,
           s.oper_day AS stored_day, f.oper_day AS fresh_day,
           CAST(s.turnover AS DECIMAL(18,4)) AS stored_turnover, CAST(f.turnover AS DECIMAL(18,4)) AS fresh_turnover
    FROM rollup f FULL OUTER JOIN s
      ON f.department IS NOT DISTINCT FROM s.department AND f.product_num IS NOT DISTINCT FROM s.product_num
     AND f.document IS NOT DISTINCT FROM s.document AND f.transaction_type IS NOT DISTINCT FROM s.transaction_type
     AND f.day_key IS NOT DISTINCT FROM s.day_key
), t AS (
    SELECT department, product_num, document, transaction_type, stored_day, fresh_day, stored_turnover, fresh_turnover,
           CASE WHEN s_dep IS NULL AND s_num IS NULL THEN 'missing'
                WHEN f_dep IS NULL AND f_num IS NULL
                THEN CASE WHEN stored_day >= DATE '2025-01-01' AND stored_day < DATE '2026-01-01' THEN 'orphan' END
                WHEN stored_day IS DISTINCT FROM fresh_day OR stored_turnover IS DISTINCT FROM fresh_turnover THEN 'stale' END AS status
    FROM j
)
SELECT * FROM t WHERE status IS NOT NULL
