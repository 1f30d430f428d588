-- uses: cleansed_fact_rows
-- Every fact row once per dimension, with the natural key of its member; null for the unknown member.
SELECT source_system, importo,
    unnest(['atto', 'classificazione_incarico', 'struttura', 'soggetto_incaricato', 'responsabile',
        'tempo_inizio', 'tempo_fine']) AS dimension,
    unnest([numero_pg_atto::VARCHAR, known_code, nome_struttura, ragione_sociale, clean,
        giorno_inizio::VARCHAR, giorno_fine::VARCHAR]) AS member
FROM cleansed_fact_rows
