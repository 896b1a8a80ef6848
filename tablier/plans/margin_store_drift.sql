-- Stored margin rows of 2025 that a reload of the sales lines would change: missing, stale or orphan.
WITH f AS (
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
), s AS (SELECT * FROM margin_store WHERE oper_day >= DATE '2025-01-01' AND oper_day < DATE '2026-01-01'),
j AS (
    SELECT coalesce(f.department, s.department) AS department, coalesce(f.oper_day, s.oper_day) AS oper_day,
           s.revenue AS stored_revenue, f.revenue AS fresh_revenue,
           s.revenue_courier AS stored_revenue_courier, f.revenue_courier AS fresh_revenue_courier,
           s.revenue_pickup AS stored_revenue_pickup, f.revenue_pickup AS fresh_revenue_pickup,
           CASE WHEN s.department IS NULL THEN 'missing'
                WHEN f.department IS NULL THEN 'orphan'
                WHEN f.revenue IS DISTINCT FROM s.revenue OR f.discount IS DISTINCT FROM s.discount
                  OR f.product_cost IS DISTINCT FROM s.product_cost
                  OR (f.revenue_courier IS NOT NULL AND (f.revenue_courier IS DISTINCT FROM s.revenue_courier
                      OR f.discount_courier IS DISTINCT FROM s.discount_courier OR f.product_cost_courier IS DISTINCT FROM s.product_cost_courier))
                  OR (f.revenue_pickup IS NOT NULL AND (f.revenue_pickup IS DISTINCT FROM s.revenue_pickup
                      OR f.discount_pickup IS DISTINCT FROM s.discount_pickup OR f.product_cost_pickup IS DISTINCT FROM s.product_cost_pickup))
                THEN 'stale' END AS status
    FROM f FULL OUTER JOIN s ON f.department = s.department AND f.oper_day = s.oper_day
)
SELECT * FROM j WHERE status IS NOT NULL
