-- Deliveries and road minutes per restaurant, day and courier.
WITH d0 AS (
    SELECT DISTINCT delivery_cooking_finish_time, open_time, delivery_print_time, delivery_send_time,
           delivery_actual_time, delivery_close_time, delivery_expected_time, open_date,
           delivery_source_key, delivery_comment, department, delivery_region, delivery_number,
           delivery_customer_name, delivery_phone, delivery_address, delivery_courier
    FROM pos_lines
    WHERE storned = 'FALSE' AND deleted_with_writeoff = 'NOT_DELETED' AND order_deleted = 'NOT_DELETED'
      AND open_date >= DATE '2025-01-01' AND open_date <= DATE '2025-12-31'
      AND delivery_cooking_finish_time IS NOT NULL
      AND delivery_courier IS NOT NULL AND delivery_courier <> 'Самовывоз'
), d1 AS (
    SELECT *,
      row_number() OVER (PARTITION BY department, delivery_cooking_finish_time, delivery_number ORDER BY
        delivery_cooking_finish_time NULLS FIRST, open_time NULLS FIRST, delivery_print_time NULLS FIRST,
        delivery_send_time NULLS FIRST, delivery_actual_time NULLS FIRST, delivery_close_time NULLS FIRST,
        delivery_expected_time NULLS FIRST, open_date NULLS FIRST, delivery_source_key NULLS FIRST,
        delivery_comment NULLS FIRST, department NULLS FIRST, delivery_region NULLS FIRST,
        delivery_number NULLS FIRST, delivery_customer_name NULLS FIRST, delivery_phone NULLS FIRST,
        delivery_address NULLS FIRST, delivery_courier NULLS FIRST) AS rn_first,
      row_number() OVER (PARTITION BY department, delivery_cooking_finish_time, delivery_number ORDER BY
        delivery_cooking_finish_time DESC NULLS LAST, open_time DESC NULLS LAST, delivery_print_time DESC NULLS LAST,
        delivery_send_time DESC NULLS LAST, delivery_actual_time DESC NULLS LAST, delivery_close_time DESC NULLS LAST,
        delivery_expected_time DESC NULLS LAST, open_date DESC NULLS LAST, delivery_source_key DESC NULLS LAST,
        delivery_comment DESC NULLS LAST, department DESC NULLS LAST, delivery_region DESC NULLS LAST,
        delivery_number DESC NULLS LAST, delivery_customer_name DESC NULLS LAST, delivery_phone DESC NULLS LAST,
        delivery_address DESC NULLS LAST, delivery_courier DESC NULLS LAST) AS rn_last
    FROM d0
), deliveries AS (
    SELECT l.department, l.delivery_cooking_finish_time, l.delivery_number,
           f.open_time, f.open_date, l.delivery_print_time, l.delivery_send_time, l.delivery_actual_time,
           l.delivery_close_time, l.delivery_expected_time, l.delivery_source_key, l.delivery_comment,
           f.delivery_region, l.delivery_customer_name, l.delivery_phone, l.delivery_address, l.delivery_courier
    FROM d1 l JOIN d1 f
      ON l.department IS NOT DISTINCT FROM f.department
     AND l.delivery_cooking_finish_time IS NOT DISTINCT FROM f.delivery_cooking_finish_time
     AND l.delivery_number IS NOT DISTINCT FROM f.delivery_number
    WHERE l.rn_last = 1 AND f.rn_first = 1
)
SELECT department, open_date, delivery_courier, count(*) AS deliveries,
       sum(epoch_us(delivery_actual_time - delivery_send_time) / 60000000.0) AS road_minutes
FROM deliveries GROUP BY 1, 2, 3
