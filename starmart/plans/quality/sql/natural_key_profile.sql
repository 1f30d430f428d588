-- uses: fact_rows
SELECT *, key_count = wider_count AS key_suffices FROM (
    SELECT 'atto' AS dimension, count(DISTINCT numero_pg_atto) AS key_count,
        count(DISTINCT [numero_pg_atto, anno_pg_atto]) AS wider_count
    FROM fact_rows WHERE is_collaborazione AND numero_pg_atto IS NOT NULL
    UNION ALL
    SELECT 'soggetto_incaricato', count(DISTINCT [ragione_sociale]),
        count(DISTINCT [ragione_sociale, ifnull(partita_iva, '***missing'), ifnull(codice_fiscale, '***missing')])
    FROM fact_rows WHERE is_collaborazione
)
