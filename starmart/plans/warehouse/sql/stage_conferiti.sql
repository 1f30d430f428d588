-- uses: fact_rows
-- omits: ids_riga, load_timestamp
SELECT id_incarico, numero_pg_atto, anno_pg_atto, landed_code AS id_classificazione_incarico,
    giorno_inizio, giorno_fine, importo, nome_struttura, nominativo_responsabile, source_system
FROM fact_rows
WHERE NOT is_collaborazione
