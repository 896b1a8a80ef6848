-- The change log folded into margin_store: each column's value from its last version that has one; stamped 2026-01-01.
WITH folded AS (
    SELECT department, oper_day,
           max_by(revenue, version) FILTER (revenue IS NOT NULL) AS revenue,
           max_by(discount, version) FILTER (discount IS NOT NULL) AS discount,
           max_by(product_cost, version) FILTER (product_cost IS NOT NULL) AS product_cost,
           max_by(revenue_courier, version) FILTER (revenue_courier IS NOT NULL) AS revenue_courier,
           max_by(discount_courier, version) FILTER (discount_courier IS NOT NULL) AS discount_courier,
           max_by(product_cost_courier, version) FILTER (product_cost_courier IS NOT NULL) AS product_cost_courier,
           max_by(revenue_pickup, version) FILTER (revenue_pickup IS NOT NULL) AS revenue_pickup,
           max_by(discount_pickup, version) FILTER (discount_pickup IS NOT NULL) AS discount_pickup,
           max_by(product_cost_pickup, version) FILTER (product_cost_pickup IS NOT NULL) AS product_cost_pickup
    FROM margin_changes GROUP BY 1, 2
)
SELECT coalesce(f.department, s.department) AS department, coalesce(f.oper_day, s.oper_day) AS oper_day,
       coalesce(f.revenue, s.revenue) AS revenue,
       coalesce(f.discount, s.discount) AS discount,
       coalesce(f.product_cost, s.product_cost) AS product_cost,
       coalesce(f.revenue_courier, s.revenue_courier) AS revenue_courier,
       coalesce(f.discount_courier, s.discount_courier) AS discount_courier,
       coalesce(f.product_cost_courier, s.product_cost_courier) AS product_cost_courier,
       coalesce(f.revenue_pickup, s.revenue_pickup) AS revenue_pickup,
       coalesce(f.discount_pickup, s.discount_pickup) AS discount_pickup,
       coalesce(f.product_cost_pickup, s.product_cost_pickup) AS product_cost_pickup,
       CASE WHEN f.department IS NOT NULL THEN TIMESTAMP '2026-01-01 00:00:00' ELSE s.updated_at END AS updated_at
FROM folded f FULL OUTER JOIN margin_store s ON f.department = s.department AND f.oper_day = s.oper_day
