-- Distinct courier delivery records of 2025.
SELECT DISTINCT delivery_cooking_finish_time, open_time, delivery_print_time, delivery_send_time, delivery_actual_time, delivery_close_time, delivery_expected_time, open_date, delivery_source_key, delivery_comment, department, delivery_region, delivery_number, delivery_customer_name, delivery_phone, delivery_address, delivery_courier
FROM pos_lines WHERE storned = 'FALSE' AND deleted_with_writeoff = 'NOT_DELETED' AND order_deleted = 'NOT_DELETED' AND open_date >= DATE '2025-01-01' AND open_date <= DATE '2025-12-31'
  AND delivery_cooking_finish_time IS NOT NULL AND delivery_courier IS NOT NULL AND delivery_courier <> 'Самовывоз'
