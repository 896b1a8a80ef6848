-- One row per order: line counts and totals over its valid lines.
WITH lines AS (SELECT DISTINCT * FROM pos_lines)
SELECT order_id, min(department) AS department, min(open_date) AS open_date, min(order_type) AS order_type,
       count(DISTINCT line_id) AS line_count,
       count(DISTINCT CASE WHEN storned = 'FALSE' AND deleted_with_writeoff = 'NOT_DELETED' AND order_deleted = 'NOT_DELETED' THEN line_id END) AS valid_lines,
       coalesce(sum(CASE WHEN storned = 'FALSE' AND deleted_with_writeoff = 'NOT_DELETED' AND order_deleted = 'NOT_DELETED' THEN coalesce(dish_sum_int, 0) END), 0) AS revenue,
       coalesce(sum(CASE WHEN storned = 'FALSE' AND deleted_with_writeoff = 'NOT_DELETED' AND order_deleted = 'NOT_DELETED' THEN coalesce(discount_sum, 0) END), 0) AS discount,
       coalesce(sum(CASE WHEN storned = 'FALSE' AND deleted_with_writeoff = 'NOT_DELETED' AND order_deleted = 'NOT_DELETED' THEN coalesce(product_cost, 0) END), 0) AS product_cost
FROM lines GROUP BY order_id
