-- Dense on purpose: every source has a row for every term that its language keeps.
WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang,
        coalesce(source, '') AS source,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents
), occurrences AS (
    SELECT document, lang, source,
        unnest(regexp_extract_all(lowered, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term,
        1 + 1000000000 * (count(*) + 2) // sum(count(*) + 2) OVER (PARTITION BY lang) AS q
    FROM occurrences GROUP BY lang, term HAVING count(DISTINCT document) >= 10
), listed AS (
    SELECT DISTINCT lang, source FROM texts
), shares AS (
    SELECT lang, source, term, q, count(document) AS seen,
        1 + 1000000000 * (seen + 2) // sum(seen + 2) OVER (PARTITION BY lang, source) AS p
    FROM listed JOIN kept USING (lang) LEFT JOIN occurrences USING (lang, source, term)
    GROUP BY lang, source, term, q
), items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, (
        SELECT coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0)
        FROM shares x JOIN shares y USING (lang, term)
        WHERE lang = a.lang AND x.source = a.source AND y.source = b.source
    ) AS value
    FROM listed a JOIN listed b ON a.lang = b.lang AND a.source <> b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares WHERE seen > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 10
