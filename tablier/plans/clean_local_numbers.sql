-- Amount cells (positions 1-4, 6, 7) of every payroll row read as numbers; blank or invalid gives 0.
WITH c AS (
    SELECT row_id, p AS position, cells[p + 1] AS cell_text
    FROM payroll_sheet, (SELECT unnest([1, 2, 3, 4, 6, 7]) AS p) ps
    WHERE len(cells) > p
)
SELECT row_id, CAST(position AS INTEGER) AS position, cell_text, coalesce(CAST(round(CASE WHEN regexp_full_match(replace(replace(replace(regexp_replace(cell_text, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), ',', '.'), ' ', ''), chr(160), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(replace(replace(replace(regexp_replace(cell_text, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), ',', '.'), ' ', ''), chr(160), '') AS DECIMAL(38,10)) END, 4) AS DECIMAL(18,4)), 0) AS amount FROM c
