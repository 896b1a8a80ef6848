-- Sales lines with a non-empty restaurant and a business day.
SELECT * FROM pos_lines WHERE department IS NOT NULL AND department <> '' AND open_date IS NOT NULL AND CAST(open_date AS VARCHAR) <> ''
