-- Only the courier columns of the 2025 report merged into margin_store; new keys get 0 totals.
WITH rep AS (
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
), src AS (SELECT department, oper_day, revenue_courier, discount_courier, product_cost_courier FROM rep WHERE revenue_courier IS NOT NULL)
SELECT coalesce(r.department, s.department) AS department, coalesce(r.oper_day, s.oper_day) AS oper_day,
       CASE WHEN s.department IS NOT NULL THEN s.revenue ELSE 0 END AS revenue,
       CASE WHEN s.department IS NOT NULL THEN s.discount ELSE 0 END AS discount,
       CASE WHEN s.department IS NOT NULL THEN s.product_cost ELSE 0 END AS product_cost,
       CASE WHEN r.department IS NOT NULL THEN r.revenue_courier ELSE s.revenue_courier END AS revenue_courier,
       CASE WHEN r.department IS NOT NULL THEN r.discount_courier ELSE s.discount_courier END AS discount_courier,
       CASE WHEN r.department IS NOT NULL THEN r.product_cost_courier ELSE s.product_cost_courier END AS product_cost_courier,
       s.revenue_pickup, s.discount_pickup, s.product_cost_pickup,
       CASE WHEN r.department IS NOT NULL THEN TIMESTAMP '2026-01-01 00:00:00' ELSE s.updated_at END AS updated_at
FROM src r FULL OUTER JOIN margin_store s ON r.department = s.department AND r.oper_day = s.oper_day
