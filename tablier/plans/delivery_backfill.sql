-- Delivery table after a 7-day-chunk backfill of 2025: per key the record that sorts last by (chunk, 17 columns).
WITH d0 AS (
    SELECT DISTINCT delivery_cooking_finish_time, open_time, delivery_print_time, delivery_send_time,
           delivery_actual_time, delivery_close_time, delivery_expected_time, open_date,
           delivery_source_key, delivery_comment, department, delivery_region, delivery_number,
           delivery_customer_name, delivery_phone, delivery_address, delivery_courier,
           (open_date - DATE '2025-01-01') // 7 AS chunk
    FROM pos_lines
    WHERE storned = 'FALSE' AND deleted_with_writeoff = 'NOT_DELETED' AND order_deleted = 'NOT_DELETED'
      AND open_date >= DATE '2025-01-01' AND open_date <= DATE '2025-12-31'
      AND delivery_cooking_finish_time IS NOT NULL
      AND delivery_courier IS NOT NULL AND delivery_courier <> 'Самовывоз'
), d1 AS (
    SELECT *, row_number() OVER (PARTITION BY department, delivery_cooking_finish_time, delivery_number ORDER BY
        chunk DESC,
        delivery_cooking_finish_time DESC NULLS LAST, open_time DESC NULLS LAST, delivery_print_time DESC NULLS LAST,
        delivery_send_time DESC NULLS LAST, delivery_actual_time DESC NULLS LAST, delivery_close_time DESC NULLS LAST,
        delivery_expected_time DESC NULLS LAST, open_date DESC NULLS LAST, delivery_source_key DESC NULLS LAST,
        delivery_comment DESC NULLS LAST, department DESC NULLS LAST, delivery_region DESC NULLS LAST,
        delivery_number DESC NULLS LAST, delivery_customer_name DESC NULLS LAST, delivery_phone DESC NULLS LAST,
        delivery_address DESC NULLS LAST, delivery_courier DESC NULLS LAST) AS rn
    FROM d0
)
SELECT department, delivery_cooking_finish_time, delivery_number, open_time, open_date,
       delivery_print_time, delivery_send_time, delivery_actual_time, delivery_close_time,
       delivery_expected_time, delivery_source_key, delivery_comment, delivery_region,
       delivery_customer_name, delivery_phone, delivery_address, delivery_courier
FROM d1 WHERE rn = 1
