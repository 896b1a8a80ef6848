-- Daily margin report of 2025: totals and courier/pickup channels over distinct valid lines.
WITH lines AS (
    SELECT DISTINCT line_id, department, open_date, delivery_service_type,
           dish_sum_int, discount_sum, product_cost
    FROM pos_lines
    WHERE storned = 'FALSE' AND deleted_with_writeoff = 'NOT_DELETED' AND order_deleted = 'NOT_DELETED'
      AND open_date >= DATE '2025-01-01' AND open_date < DATE '2026-01-01'
      AND department IS NOT NULL AND department <> ''
)
SELECT department, open_date AS oper_day,
       sum(coalesce(dish_sum_int, 0)) AS revenue,
       sum(coalesce(discount_sum, 0)) AS discount,
       sum(coalesce(product_cost, 0)) AS product_cost,
       sum(CASE WHEN delivery_service_type = 'COURIER' THEN coalesce(dish_sum_int, 0) END) AS revenue_courier,
       sum(CASE WHEN delivery_service_type = 'COURIER' THEN coalesce(discount_sum, 0) END) AS discount_courier,
       sum(CASE WHEN delivery_service_type = 'COURIER' THEN coalesce(product_cost, 0) END) AS product_cost_courier,
       sum(CASE WHEN delivery_service_type = 'PICKUP' THEN coalesce(dish_sum_int, 0) END) AS revenue_pickup,
       sum(CASE WHEN delivery_service_type = 'PICKUP' THEN coalesce(discount_sum, 0) END) AS discount_pickup,
       sum(CASE WHEN delivery_service_type = 'PICKUP' THEN coalesce(product_cost, 0) END) AS product_cost_pickup
FROM lines GROUP BY 1, 2
