-- Nightly stock run: merge 2025 postings, FIFO balances from the merged table, discrepancies against counts.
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
), daily AS (
    SELECT department, product_num, oper_day, sum(coalesce(turnover, 0)) AS net
    FROM merged WHERE oper_day <= DATE '2025-12-31' GROUP BY 1, 2, 3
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
), names AS (SELECT department, product_num, min(product_name) AS product_name FROM merged GROUP BY 1, 2
), balances AS (
    SELECT p.department, p.product_num, n.product_name, p.snapshot_day, p.production_day,
           CAST(greatest(0, least(p.q, p.r - p.i)) AS DECIMAL(18,4)) AS qty_closing
    FROM pairs p LEFT JOIN names n USING (department, product_num)
    WHERE greatest(0, least(p.q, p.r - p.i)) > 0
), scope AS (SELECT DISTINCT department, anchor_day, product_num FROM stock_counts
), plan AS (
    SELECT b.department, b.product_num, b.product_name AS plan_name, b.snapshot_day AS anchor_day, b.production_day, b.qty_closing AS plan_qty
    FROM balances b WHERE EXISTS (SELECT 1 FROM scope s WHERE s.department = b.department AND s.anchor_day = b.snapshot_day AND s.product_num = b.product_num)
), j AS (
    SELECT coalesce(f.department, p.department) AS department, coalesce(f.product_num, p.product_num) AS product_num,
           f.product_name AS fact_name, p.plan_name, coalesce(f.anchor_day, p.anchor_day) AS anchor_day,
           coalesce(f.production_day, p.production_day) AS production_day,
           coalesce(p.plan_qty, 0) AS plan_qty, coalesce(f.qty_fact, 0) AS fact_qty
    FROM plan p FULL OUTER JOIN stock_counts f
      ON p.department = f.department AND p.product_num = f.product_num AND p.anchor_day = f.anchor_day AND p.production_day = f.production_day
), list_names AS (SELECT CASE WHEN regexp_replace(product_num, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') <> '' AND regexp_full_match(regexp_replace(product_num, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '0+') THEN '0' ELSE regexp_replace(regexp_replace(product_num, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '^0+', '') END AS canon, min(product_name) AS list_name FROM prep_items GROUP BY 1
), disc AS (
    SELECT j.department, j.product_num, coalesce(j.fact_name, j.plan_name, n.list_name) AS product_name, j.anchor_day, j.production_day,
           CAST(j.plan_qty AS DECIMAL(18,4)) AS plan_qty, CAST(j.fact_qty AS DECIMAL(18,4)) AS fact_qty,
           CAST(j.fact_qty - j.plan_qty AS DECIMAL(18,4)) AS diff_qty
    FROM j LEFT JOIN list_names n ON n.canon = CASE WHEN regexp_replace(j.product_num, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') <> '' AND regexp_full_match(regexp_replace(j.product_num, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '0+') THEN '0' ELSE regexp_replace(regexp_replace(j.product_num, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '^0+', '') END
    WHERE j.plan_qty <> 0 OR j.fact_qty <> 0
)
SELECT * FROM disc
