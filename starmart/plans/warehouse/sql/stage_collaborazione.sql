-- uses: fact_rows
-- omits: ids_riga, load_timestamp
SELECT id_incarico, numero_pg_atto, anno_pg_atto, oggetto, landed_code AS id_classificazione_incarico,
    descrizione_classificazione_incarico, norma_titolo_base, importo, nome_struttura, nominativo_responsabile,
    ragione_sociale, partita_iva, codice_fiscale, giorno_inizio, giorno_fine, source_system
FROM fact_rows
WHERE is_collaborazione
