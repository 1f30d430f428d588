-- uses: cleansed_fact_rows, dim_manager
-- omits: ids_riga, ids_struttura, ids_classificazione_incarico, ids_soggetto_incaricato, ids_atto, load_timestamp
SELECT id_incarico,
    coalesce(strftime(giorno_inizio, '%Y%m%d')::INTEGER, -1) AS ids_giorno,
    coalesce(strftime(giorno_fine, '%Y%m%d')::INTEGER, -1) AS ids_giorno_fine,
    coalesce(m.ids_responsabile, -1) AS ids_responsabile, importo, durata_giorni, numero_pg_atto, anno_pg_atto,
    landed_code AS id_classificazione_incarico_originale, current_code AS id_classificazione_incarico,
    nome_struttura, giorno_inizio, giorno_fine, f.nominativo_responsabile, ragione_sociale, f.source_system
FROM cleansed_fact_rows f
LEFT JOIN dim_manager m ON m.nominativo_responsabile = f.clean
