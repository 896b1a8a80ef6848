-- Daily data-quality counts of landed sales lines; a NULL day is one row.
WITH d AS (SELECT DISTINCT * FROM pos_lines)
SELECT p.open_date,
       p.row_count, p.line_count, p.row_count - p.line_count AS repeated_rows,
       q.reversed, q.deleted, q.no_department, q.null_measure, q.late
FROM (SELECT open_date, count(*) AS row_count, count(DISTINCT line_id) AS line_count FROM pos_lines GROUP BY 1) p
JOIN (
    SELECT open_date,
           count(*) FILTER (WHERE storned = 'TRUE') AS reversed,
           count(*) FILTER (WHERE deleted_with_writeoff <> 'NOT_DELETED' OR order_deleted <> 'NOT_DELETED') AS deleted,
           count(*) FILTER (WHERE department IS NULL OR department = '') AS no_department,
           count(*) FILTER (WHERE dish_sum_int IS NULL OR discount_sum IS NULL OR product_cost IS NULL) AS null_measure,
           count(*) FILTER (WHERE CAST(exported_at AS DATE) > open_date + 1) AS late
    FROM d GROUP BY 1
) q ON p.open_date IS NOT DISTINCT FROM q.open_date
