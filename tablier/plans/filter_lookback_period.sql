-- Stock postings filed in the seven days before 2026-01-01.
SELECT * FROM stock_moves WHERE filter_day >= DATE '2025-12-25' AND filter_day < DATE '2026-01-01'
