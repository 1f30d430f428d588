WITH worded AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE item IS NOT NULL AND len(words) > 0
), runs AS (
    SELECT doc_id, item, size, unnest(range(1, len(words) - size + 2)) AS start, unnest(list_transform(
        range(1, len(words) - size + 2), lambda first: array_to_string(words[first:first + size - 1], ' ')
    )) AS run
    FROM worded JOIN lengths ON item IS NULL OR size = least(len(words), 10)
), hits AS (
    SELECT d.doc_id, i.item, unnest(range(d.start, d.start + d.size)) AS place
    FROM runs d JOIN runs i USING (run)
    WHERE d.doc_id IS NOT NULL AND i.item IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT hits.item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item, ',' ORDER BY hits.item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, n_words
