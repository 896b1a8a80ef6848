-- The 2025 discount-type report stamped with the load time.
SELECT *, TIMESTAMP '2026-01-01 00:00:00' AS updated_at FROM (
WITH lines AS (
    SELECT DISTINCT line_id, order_id, department, open_date,
           coalesce(nullif(regexp_replace(order_discount_type, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), ''), 'Без скидки') AS discount_type,
           dish_sum_int, discount_sum
    FROM pos_lines
    WHERE storned = 'FALSE' AND deleted_with_writeoff = 'NOT_DELETED' AND order_deleted = 'NOT_DELETED'
      AND order_type IN ('Delivery by courier', 'Доставка самовывоз')
      AND open_date >= DATE '2025-01-01' AND open_date < DATE '2026-01-01'
      AND department IS NOT NULL AND department <> ''
)
SELECT department, open_date AS oper_day, discount_type,
       count(DISTINCT order_id) AS orders_count,
       sum(coalesce(dish_sum_int, 0)) AS revenue,
       sum(coalesce(discount_sum, 0)) AS discount_sum
FROM lines GROUP BY 1, 2, 3
)
