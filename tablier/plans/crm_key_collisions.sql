-- CRM keys shared by more than one report row, with the revenue of all of them.
WITH lines AS (
    SELECT DISTINCT line_id, close_time, delivery_close_time, delivery_customer_name, delivery_phone, delivery_customer_phone, order_num, table_num, department, banquet, delivery_service_type, order_discount_type, delivery_email, pay_types_combo, origin_name, dish_sum_int
    FROM pos_lines
    WHERE storned = 'FALSE' AND deleted_with_writeoff = 'NOT_DELETED' AND order_deleted = 'NOT_DELETED'
      AND open_date >= DATE '2025-01-01' AND open_date <= DATE '2025-12-31'
), rep AS (
    SELECT close_time, delivery_close_time, delivery_customer_name, delivery_phone, delivery_customer_phone, order_num, table_num, department, banquet, delivery_service_type, order_discount_type, delivery_email, pay_types_combo, origin_name, sum(dish_sum_int) AS dish_sum_int FROM lines GROUP BY ALL
)
SELECT close_time, department, order_num, pay_types_combo,
       count(*) AS report_rows, sum(dish_sum_int) AS dish_sum_total
FROM rep GROUP BY close_time, department, order_num, pay_types_combo
HAVING count(*) > 1
