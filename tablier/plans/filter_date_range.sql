-- Sales lines of 2025-03-01 to 2025-03-31, both included.
SELECT * FROM pos_lines WHERE open_date >= DATE '2025-03-01' AND open_date <= DATE '2025-03-31'
