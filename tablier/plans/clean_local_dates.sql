-- Day cell of each non-empty payroll row read as d.m.yyyy or d.m.yy (69-99 -> 19xx, 00-68 -> 20xx).
WITH r AS (SELECT row_id, cells[1] AS day_text, regexp_replace(cells[1], '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS t FROM payroll_sheet WHERE len(cells) >= 1)
SELECT row_id, day_text, CASE WHEN regexp_full_match(t, '[0-9]{1,2}\.[0-9]{1,2}\.([0-9]{4}|[0-9]{2})') THEN CAST(try_strptime(split_part(t, '.', 1) || '.' || split_part(t, '.', 2) || '.' || CASE WHEN length(split_part(t, '.', 3)) = 4 THEN split_part(t, '.', 3) WHEN CAST(split_part(t, '.', 3) AS INTEGER) >= 69 THEN '19' || split_part(t, '.', 3) ELSE '20' || split_part(t, '.', 3) END, '%d.%m.%Y') AS DATE) END AS day FROM r
