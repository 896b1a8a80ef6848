-- Orders, revenue and discount per restaurant, day and opening hour (delivery orders, 2025).
WITH lines AS (
    SELECT DISTINCT line_id, order_id, department, open_date,
           coalesce(try_cast(nullif(regexp_extract(regexp_replace(hour_open, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '^([0-9]+)', 1), '') AS INTEGER), 0) AS hour,
           dish_sum_int, discount_sum
    FROM pos_lines
    WHERE storned = 'FALSE' AND deleted_with_writeoff = 'NOT_DELETED' AND order_deleted = 'NOT_DELETED'
      AND order_type IN ('Delivery by courier', 'Доставка самовывоз')
      AND open_date >= DATE '2025-01-01' AND open_date < DATE '2026-01-01'
      AND department IS NOT NULL
)
SELECT department, open_date AS oper_day, hour,
       count(DISTINCT order_id) AS orders_count,
       sum(coalesce(dish_sum_int, 0)) AS revenue,
       sum(coalesce(discount_sum, 0)) AS discount
FROM lines GROUP BY 1, 2, 3
