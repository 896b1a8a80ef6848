-- CRM report rows of 2025 (14 order fields) kept last-wins under the four-column key.
WITH lines AS (
    SELECT DISTINCT line_id, close_time, delivery_close_time, delivery_customer_name, delivery_phone, delivery_customer_phone, order_num, table_num, department, banquet, delivery_service_type, order_discount_type, delivery_email, pay_types_combo, origin_name, dish_sum_int, discount_sum, product_cost
    FROM pos_lines
    WHERE storned = 'FALSE' AND deleted_with_writeoff = 'NOT_DELETED' AND order_deleted = 'NOT_DELETED'
      AND open_date >= DATE '2025-01-01' AND open_date <= DATE '2025-12-31'
), rep AS (
    SELECT close_time, delivery_close_time, delivery_customer_name, delivery_phone, delivery_customer_phone, order_num, table_num, department, banquet, delivery_service_type, order_discount_type, delivery_email, pay_types_combo, origin_name,
           sum(dish_sum_int) AS dish_sum_int, sum(discount_sum) AS discount_sum, sum(product_cost) AS product_cost
    FROM lines GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY close_time, department, order_num, pay_types_combo
                                 ORDER BY close_time DESC NULLS LAST, delivery_close_time DESC NULLS LAST, delivery_customer_name DESC NULLS LAST, delivery_phone DESC NULLS LAST, delivery_customer_phone DESC NULLS LAST, order_num DESC NULLS LAST, table_num DESC NULLS LAST, department DESC NULLS LAST, banquet DESC NULLS LAST, delivery_service_type DESC NULLS LAST, order_discount_type DESC NULLS LAST, delivery_email DESC NULLS LAST, pay_types_combo DESC NULLS LAST, origin_name DESC NULLS LAST) AS rn
    FROM rep
)
SELECT close_time, department, order_num, pay_types_combo, banquet, delivery_close_time,
       delivery_customer_name, delivery_phone, delivery_customer_phone, delivery_email,
       delivery_service_type, table_num, order_discount_type, origin_name,
       dish_sum_int, discount_sum, product_cost
FROM ranked WHERE rn = 1
