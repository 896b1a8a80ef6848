-- Distances between the sources of each language, and the terms that tell each source from its language.
WITH texts AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
words AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
),
kept AS (SELECT lang, term, count(*) AS lang_n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
langs AS (
    SELECT lang, count(term) AS terms, coalesce(sum(lang_n), 0) AS lang_total
    FROM (SELECT DISTINCT lang FROM texts) LEFT JOIN kept USING (lang) GROUP BY ALL
),
counts AS (SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (
    SELECT lang, source, coalesce(sum(n), 0) AS total
    FROM (SELECT DISTINCT lang, source FROM texts) LEFT JOIN counts USING (lang, source) GROUP BY ALL
),
shares AS (
    SELECT g.lang, g.source, k.term, coalesce(n, 0) AS n,
           1 + 1000000000 * (coalesce(n, 0) + 2)::HUGEINT // (total + 2 * terms) AS p,
           1 + 1000000000 * (lang_n + 2)::HUGEINT // (lang_total + 2 * terms) AS usual
    FROM groups g JOIN langs USING (lang) JOIN kept k ON k.lang = g.lang
    LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term
),
found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0)::BIGINT AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, ((p - usual) * (p - usual) // (p + usual))::BIGINT
    FROM shares WHERE n > 0 AND p > usual
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM found QUALIFY part = 'pair' OR rank <= 10
