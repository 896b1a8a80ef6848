-- Customers per restaurant and month, and those whose first month anywhere is this one.
WITH l AS (
    SELECT DISTINCT department, open_date, nullif(regexp_replace(delivery_phone, '[^0-9]', '', 'g'), '') AS phone
    FROM pos_lines WHERE storned = 'FALSE' AND deleted_with_writeoff = 'NOT_DELETED' AND order_deleted = 'NOT_DELETED' AND open_date IS NOT NULL AND department IS NOT NULL AND department <> ''
), f AS (SELECT phone, date_trunc('month', min(open_date)) AS first_month FROM l WHERE phone IS NOT NULL GROUP BY 1),
c AS (SELECT DISTINCT department, CAST(date_trunc('month', open_date) AS DATE) AS month, phone FROM l WHERE phone IS NOT NULL)
SELECT c.department, c.month, count(*) AS customers, count(*) FILTER (WHERE f.first_month = c.month) AS new_customers
FROM c JOIN f USING (phone) GROUP BY 1, 2
