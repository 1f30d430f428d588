-- uses: title_cases
-- All rows of both sources under the warehouse's column names.
SELECT r.* EXCLUDE (unit, manager, contractor),
    u.titled AS nome_struttura, m.titled AS nominativo_responsabile, c.titled AS ragione_sociale,
    coalesce(u.titled, '*** struttura fittizia') AS unit_member,
    if(landed_code = 'z1', 'z5', landed_code) AS current_code,
    if(giorno_inizio <= giorno_fine, giorno_fine - giorno_inizio, NULL)::INTEGER AS durata_giorni,
    source_system = 'incarichi di collaborazione' AS is_collaborazione
FROM (
    SELECT 'incarichi di collaborazione' AS source_system, id AS id_incarico, n_pg_atto AS numero_pg_atto, anno_pg_atto,
        classificazione_incarichi AS landed_code, importo, durata_dal AS giorno_inizio, durata_al AS giorno_fine,
        settore_dipartimento_area AS unit, responsabile AS manager, ragione_sociale AS contractor,
        partita_iva, codice_fiscale, oggetto, norma_o_titolo AS norma_titolo_base,
        descrizione_classificazione_incarichi AS descrizione_classificazione_incarico
    FROM lt_incarichi_di_collaborazione
    UNION ALL BY NAME
    SELECT 'incarichi conferiti' AS source_system, id AS id_incarico, n_pg_atto AS numero_pg_atto, anno_pg_atto,
        classificazione_incarico AS landed_code, compenso_previsto AS importo,
        data_inizio_incarico AS giorno_inizio, data_fine_incarico AS giorno_fine,
        struttura_conferente AS unit, responsabile_della_struttura_conferente AS manager
    FROM lt_incarichi_conferiti
) r
LEFT JOIN title_cases u ON u.landed = r.unit
LEFT JOIN title_cases m ON m.landed = r.manager
LEFT JOIN title_cases c ON c.landed = r.contractor
