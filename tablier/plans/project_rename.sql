-- Sales lines projected to the delivery report's seventeen columns.
SELECT delivery_cooking_finish_time, open_time, delivery_print_time, delivery_send_time, delivery_actual_time, delivery_close_time, delivery_expected_time, open_date, delivery_source_key, delivery_comment, department, delivery_region, delivery_number, delivery_customer_name, delivery_phone, delivery_address, delivery_courier FROM pos_lines
