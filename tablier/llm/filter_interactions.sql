-- What five filters remove from each source of documents, in all 120 orders of applying them.
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
failures AS (
    SELECT t.part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
           concat(
               CASE WHEN len(words) < 200 THEN 'A' ELSE '' END,
               CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' ELSE '' END,
               CASE WHEN 100 * len(regexp_extract_all(text, '[A-Z]')) > 2 * length(text) THEN 'C' ELSE '' END,
               CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END,
               CASE WHEN min(t.doc_id) OVER (PARTITION BY text) < t.doc_id THEN 'E' ELSE '' END
           ) AS failed
    FROM texts t LEFT JOIN labels l USING (doc_id)
),
counted AS (
    SELECT part, failed, count(*) AS docs, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
    FROM failures GROUP BY ALL
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
),
steps AS (
    SELECT filter_order, step, substr(filter_order, step, 1) AS own, substr(filter_order, 1, step - 1) AS earlier
    FROM orders, (SELECT unnest(range(1, 6)) AS step)
),
placed AS (
    SELECT *, contains(failed, own) AS fails, translate(failed, earlier, '') <> failed AS gone
    FROM counted, steps
),
at_steps AS (
    SELECT part, filter_order, step::INTEGER AS step, own,
           coalesce(sum(docs) FILTER (NOT fails AND NOT gone), 0)::BIGINT AS kept,
           coalesce(sum(docs) FILTER (fails AND NOT gone), 0)::BIGINT AS removed,
           coalesce(sum(docs) FILTER (fails AND gone), 0)::BIGINT AS redundant,
           coalesce(sum(docs) FILTER (failed = own), 0)::BIGINT AS unique_fails,
           coalesce(sum(good) FILTER (fails AND NOT gone), 0)::BIGINT AS good_lost,
           coalesce(sum(toxic) FILTER (fails AND NOT gone), 0)::BIGINT AS toxic_lost
    FROM placed GROUP BY ALL
)
SELECT * EXCLUDE (own), (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley FROM at_steps
