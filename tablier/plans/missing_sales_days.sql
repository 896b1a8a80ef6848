-- Days of 2025 on which a restaurant with valid sales in 2025 has none.
WITH counted AS (
    SELECT DISTINCT department, open_date FROM pos_lines
    WHERE storned = 'FALSE' AND deleted_with_writeoff = 'NOT_DELETED' AND order_deleted = 'NOT_DELETED' AND department IS NOT NULL AND department <> '' AND open_date IS NOT NULL
), depts AS (
    SELECT DISTINCT department FROM counted WHERE open_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
), cal AS (
    SELECT CAST(d AS DATE) AS missing_day FROM generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d)
)
SELECT depts.department, cal.missing_day
FROM depts, cal
WHERE NOT EXISTS (SELECT 1 FROM counted c WHERE c.department = depts.department AND c.open_date = cal.missing_day)
