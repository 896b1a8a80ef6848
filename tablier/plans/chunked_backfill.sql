-- The 7-day chunks of 2025 with the distinct lines whose day falls in each.
WITH chunks AS (
    SELECT CAST(k AS INTEGER) AS chunk_no,
           CAST(DATE '2025-01-01' + CAST(7 * k AS INTEGER) AS DATE) AS chunk_start,
           CAST(least(DATE '2025-01-01' + CAST(7 * k + 6 AS INTEGER), DATE '2025-12-31') AS DATE) AS chunk_end
    FROM range(0, 53) t(k)
)
SELECT c.chunk_no, c.chunk_start, c.chunk_end,
       (SELECT count(DISTINCT line_id) FROM pos_lines p WHERE p.open_date BETWEEN c.chunk_start AND c.chunk_end) AS line_count
FROM chunks c
