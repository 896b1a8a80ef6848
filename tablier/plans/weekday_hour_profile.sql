-- Average distinct orders per ISO weekday and opening hour per restaurant over 2025.
WITH lines AS (
    SELECT DISTINCT department, isodow(open_date) AS weekday, hour(open_time) AS hour, order_id
    FROM pos_lines
    WHERE storned = 'FALSE' AND deleted_with_writeoff = 'NOT_DELETED' AND order_deleted = 'NOT_DELETED' AND open_date >= DATE '2025-01-01' AND open_date < DATE '2026-01-01'
      AND department IS NOT NULL AND department <> ''
), cal AS (
    SELECT isodow(CAST(d AS DATE)) AS weekday, count(*) AS n
    FROM generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d) GROUP BY 1
)
SELECT l.department, CAST(l.weekday AS INTEGER) AS weekday, CAST(l.hour AS INTEGER) AS hour,
       count(*) / max(cal.n) AS avg_orders
FROM lines l JOIN cal USING (weekday)
GROUP BY l.department, l.weekday, l.hour
