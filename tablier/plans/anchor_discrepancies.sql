-- Planned against counted quantities for every batch of every counted product and day.
WITH scope AS (SELECT DISTINCT department, anchor_day, product_num FROM stock_counts
), plan AS (
    SELECT b.department, b.product_num, b.product_name AS plan_name, b.snapshot_day AS anchor_day, b.production_day, b.qty_closing AS plan_qty
    FROM lot_balances b WHERE EXISTS (SELECT 1 FROM scope s WHERE s.department = b.department AND s.anchor_day = b.snapshot_day AND s.product_num = b.product_num)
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
