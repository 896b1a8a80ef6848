WITH l AS (SELECT DISTINCT * FROM pos_lines),
o AS (SELECT order_id, min(nullif(department, '')) AS d, min(open_date) AS o FROM l GROUP BY 1)
SELECT l.* REPLACE (coalesce(nullif(department, ''), o.d) AS department, coalesce(open_date, o.o) AS open_date),
       coalesce(try_cast(regexp_extract(regexp_replace(hour_open, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+', ''), '^[0-9]+') AS INTEGER), 0) AS hour,
       coalesce(nullif(regexp_replace(order_discount_type, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), ''), 'Без скидки') AS discount_type,
       nullif(regexp_replace(delivery_phone, '[^0-9]', '', 'g'), '') AS phone,
       storned = 'FALSE' AND deleted_with_writeoff = 'NOT_DELETED' AND order_deleted = 'NOT_DELETED' AS valid,
       coalesce(department, '') = '' OR open_date IS NULL AS repaired
FROM l JOIN o USING (order_id)
WHERE coalesce(nullif(department, ''), o.d) IS NOT NULL AND coalesce(open_date, o.o) IS NOT NULL
