-- Distinct orders and revenue of distinct valid 2025 lines per restaurant and day.
WITH l AS (SELECT DISTINCT line_id, order_id, department, open_date, dish_sum_int FROM pos_lines
   WHERE storned = 'FALSE' AND deleted_with_writeoff = 'NOT_DELETED' AND order_deleted = 'NOT_DELETED' AND open_date >= DATE '2025-01-01' AND open_date < DATE '2026-01-01' AND department IS NOT NULL AND department <> '')
SELECT department, open_date AS oper_day, count(DISTINCT order_id) AS orders_count, sum(coalesce(dish_sum_int, 0)) AS revenue FROM l GROUP BY 1, 2
