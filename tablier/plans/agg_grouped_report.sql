-- Revenue, discount and cost of distinct valid 2025 lines per restaurant and order type.
WITH l AS (SELECT DISTINCT line_id, department, order_type, dish_sum_int, discount_sum, product_cost FROM pos_lines
   WHERE storned = 'FALSE' AND deleted_with_writeoff = 'NOT_DELETED' AND order_deleted = 'NOT_DELETED' AND open_date >= DATE '2025-01-01' AND open_date < DATE '2026-01-01' AND department IS NOT NULL AND department <> '')
SELECT department, order_type, sum(coalesce(dish_sum_int, 0)) AS revenue, sum(coalesce(discount_sum, 0)) AS discount,
       sum(coalesce(product_cost, 0)) AS product_cost FROM l GROUP BY 1, 2
