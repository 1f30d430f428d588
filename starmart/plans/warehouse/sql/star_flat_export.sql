-- uses: cleansed_fact_rows, dim_act, dim_classification, dim_contractor
SELECT id_incarico, f.source_system, importo, durata_giorni, f.numero_pg_atto, a.anno_pg_atto,
    if(f.numero_pg_atto IS NULL, '*** atto fittizio', a.oggetto) AS oggetto, a.norma_titolo_base,
    known_code AS id_classificazione_incarico,
    if(known_code IS NULL, '*** classificazione fittizia', k.descrizione_classificazione_incarico)
        AS descrizione_classificazione_incarico,
    unit_member AS nome_struttura, coalesce(f.ragione_sociale, '*** soggetto fittizio') AS ragione_sociale,
    c.partita_iva, c.codice_fiscale, coalesce(clean, '*** responsabile fittizio') AS nominativo_responsabile,
    coalesce(giorno_inizio, DATE '1900-01-01') AS giorno, coalesce(year(giorno_inizio), 1900)::INTEGER AS anno,
    coalesce('q' || quarter(giorno_inizio), '*** trimestre fittizio') AS trimestre,
    coalesce(giorno_fine, DATE '1900-01-01') AS giorno_fine, coalesce(year(giorno_fine), 1900)::INTEGER AS anno_fine
FROM cleansed_fact_rows f
LEFT JOIN dim_act a ON a.numero_pg_atto = f.numero_pg_atto
LEFT JOIN dim_classification k ON k.id_classificazione_incarico = f.known_code
LEFT JOIN dim_contractor c ON c.ragione_sociale = f.ragione_sociale
