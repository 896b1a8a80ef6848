-- One row per phone (digits of delivery_phone) over distinct valid lines with a day.
WITH l AS (
    SELECT DISTINCT line_id, order_id, department, open_date, dish_sum_int,
           nullif(regexp_replace(delivery_phone, '[^0-9]', '', 'g'), '') AS phone
    FROM pos_lines WHERE storned = 'FALSE' AND deleted_with_writeoff = 'NOT_DELETED' AND order_deleted = 'NOT_DELETED' AND open_date IS NOT NULL
)
SELECT phone, count(DISTINCT order_id) AS orders, sum(coalesce(dish_sum_int, 0)) AS revenue,
       min(open_date) AS first_day, max(open_date) AS last_day, count(DISTINCT department) AS departments
FROM l WHERE phone IS NOT NULL GROUP BY phone
