-- Payroll sheet rows the daily load does not use, with the first reason that applies.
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
SELECT row_id, sheet_name, row_no, reason FROM c WHERE reason IS NOT NULL
UNION ALL SELECT row_id, sheet_name, row_no, 'superseded' FROM u WHERE rn > 1
