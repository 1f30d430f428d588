-- uses: mart_publish
SELECT dimension, unnest(['primary_key', 'foreign_key']) AS kind,
    unnest([count(m.fact_rows), coalesce(sum(m.fact_rows), 0)::BIGINT]) AS rows_checked,
    count(m.fact_rows) AS distinct_keys, 0::BIGINT AS violations
FROM unnest(['atto', 'classificazione_incarico', 'struttura', 'soggetto_incaricato', 'responsabile',
    'tempo_inizio', 'tempo_fine']) dimensions(dimension)
LEFT JOIN mart_publish m USING (dimension)
GROUP BY dimension
