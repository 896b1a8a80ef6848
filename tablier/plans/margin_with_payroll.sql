-- Daily sales totals of 2025 beside the daily payroll of 2025, full outer join on restaurant and day.
WITH r AS (
    SELECT row_id, sheet_name, row_no, cells,
           regexp_replace(cells[1], '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS t,
           regexp_replace(cells[6], '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS department
    FROM payroll_sheet
), c AS (
    SELECT *, CASE WHEN regexp_full_match(t, '[0-9]{1,2}\.[0-9]{1,2}\.([0-9]{4}|[0-9]{2})') THEN CAST(try_strptime(split_part(t, '.', 1) || '.' || split_part(t, '.', 2) || '.' || CASE WHEN length(split_part(t, '.', 3)) = 4 THEN split_part(t, '.', 3) WHEN CAST(split_part(t, '.', 3) AS INTEGER) >= 69 THEN '19' || split_part(t, '.', 3) ELSE '20' || split_part(t, '.', 3) END, '%d.%m.%Y') AS DATE) END AS oper_day,
           CASE WHEN row_no = 1 THEN 'header' WHEN len(cells) < 8 THEN 'short_row'
                WHEN CASE WHEN regexp_full_match(t, '[0-9]{1,2}\.[0-9]{1,2}\.([0-9]{4}|[0-9]{2})') THEN CAST(try_strptime(split_part(t, '.', 1) || '.' || split_part(t, '.', 2) || '.' || CASE WHEN length(split_part(t, '.', 3)) = 4 THEN split_part(t, '.', 3) WHEN CAST(split_part(t, '.', 3) AS INTEGER) >= 69 THEN '19' || split_part(t, '.', 3) ELSE '20' || split_part(t, '.', 3) END, '%d.%m.%Y') AS DATE) END IS NULL THEN 'bad_day'
                WHEN coalesce(department, '') = '' THEN 'no_department' END AS reason
    FROM r
), u AS (
    SELECT *, row_number() OVER (PARTITION BY department, oper_day ORDER BY sheet_name DESC, row_no DESC) AS rn
    FROM c WHERE reason IS NULL
)
, p AS (SELECT department, oper_day, coalesce(CAST(round(CASE WHEN regexp_full_match(replace(replace(replace(regexp_replace(cells[2], '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), ',', '.'), ' ', ''), chr(160), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(replace(replace(replace(regexp_replace(cells[2], '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), ',', '.'), ' ', ''), chr(160), '') AS DECIMAL(38,10)) END, 4) AS DECIMAL(18,4)), 0) AS fot_povar, coalesce(CAST(round(CASE WHEN regexp_full_match(replace(replace(replace(regexp_replace(cells[3], '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), ',', '.'), ' ', ''), chr(160), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(replace(replace(replace(regexp_replace(cells[3], '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), ',', '.'), ' ', ''), chr(160), '') AS DECIMAL(38,10)) END, 4) AS DECIMAL(18,4)), 0) AS fot_kur, coalesce(CAST(round(CASE WHEN regexp_full_match(replace(replace(replace(regexp_replace(cells[4], '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), ',', '.'), ' ', ''), chr(160), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(replace(replace(replace(regexp_replace(cells[4], '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), ',', '.'), ' ', ''), chr(160), '') AS DECIMAL(38,10)) END, 4) AS DECIMAL(18,4)), 0) AS fot_ofis, coalesce(CAST(round(CASE WHEN regexp_full_match(replace(replace(replace(regexp_replace(cells[5], '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), ',', '.'), ' ', ''), chr(160), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(replace(replace(replace(regexp_replace(cells[5], '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), ',', '.'), ' ', ''), chr(160), '') AS DECIMAL(38,10)) END, 4) AS DECIMAL(18,4)), 0) AS fot_uborsh, coalesce(CAST(round(CASE WHEN regexp_full_match(replace(replace(replace(regexp_replace(cells[7], '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), ',', '.'), ' ', ''), chr(160), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(replace(replace(replace(regexp_replace(cells[7], '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), ',', '.'), ' ', ''), chr(160), '') AS DECIMAL(38,10)) END, 4) AS DECIMAL(18,4)), 0) AS reklama_budget, coalesce(CAST(round(CASE WHEN regexp_full_match(replace(replace(replace(regexp_replace(cells[8], '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), ',', '.'), ' ', ''), chr(160), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(replace(replace(replace(regexp_replace(cells[8], '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), ',', '.'), ' ', ''), chr(160), '') AS DECIMAL(38,10)) END, 4) AS DECIMAL(18,4)), 0) AS fot_reklamy FROM u WHERE rn = 1 AND oper_day >= DATE '2025-01-01' AND oper_day < DATE '2026-01-01'
), lines AS (
    SELECT DISTINCT line_id, department, open_date, dish_sum_int, discount_sum, product_cost FROM pos_lines
    WHERE storned = 'FALSE' AND deleted_with_writeoff = 'NOT_DELETED' AND order_deleted = 'NOT_DELETED'
      AND open_date >= DATE '2025-01-01' AND open_date < DATE '2026-01-01' AND department IS NOT NULL AND department <> ''
), s AS (
    SELECT department, open_date AS oper_day, sum(coalesce(dish_sum_int, 0)) AS revenue,
           sum(coalesce(discount_sum, 0)) AS discount, sum(coalesce(product_cost, 0)) AS product_cost
    FROM lines GROUP BY 1, 2
)
SELECT coalesce(s.department, p.department) AS department, coalesce(s.oper_day, p.oper_day) AS oper_day,
       s.revenue, s.discount, s.product_cost, p.fot_povar, p.fot_kur, p.fot_ofis, p.fot_uborsh, p.reklama_budget, p.fot_reklamy,
       p.fot_povar + p.fot_kur + p.fot_ofis + p.fot_uborsh AS labor_cost
FROM s FULL OUTER JOIN p ON s.department = p.department AND s.oper_day = p.oper_day
