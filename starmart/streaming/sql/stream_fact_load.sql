-- uses: fact_rows, title_cases, manager_name_mapping, dim_manager
-- omits: ids_struttura, ids_classificazione_incarico, ids_soggetto_incaricato, ids_atto
SELECT DISTINCT update_id, id AS id_incarico,
    coalesce(strftime(durata_dal, '%Y%m%d')::INTEGER, -1) AS ids_giorno,
    coalesce(strftime(durata_al, '%Y%m%d')::INTEGER, -1) AS ids_giorno_fine,
    coalesce(d.ids_responsabile, -1) AS ids_responsabile, importo,
    if(durata_dal <= durata_al, durata_al - durata_dal, NULL)::INTEGER AS durata_giorni,
    list_filter([
        if(n_pg_atto IN (SELECT numero_pg_atto FROM fact_rows), NULL, 'atto'),
        if(if(classificazione_incarichi = 'z1', 'z5', classificazione_incarichi)
            IN (SELECT landed_code FROM fact_rows WHERE is_collaborazione), NULL, 'classificazione_incarico'),
        if(d.ids_responsabile IS NOT NULL, NULL, 'responsabile'),
        if(c.titled IN (SELECT ragione_sociale FROM fact_rows), NULL, 'soggetto_incaricato'),
        if(u.titled IN (SELECT nome_struttura FROM fact_rows), NULL, 'struttura')
    ], lambda name: name IS NOT NULL) AS unmatched
FROM collaborazione_updates
LEFT JOIN title_cases u ON u.landed = settore_dipartimento_area
LEFT JOIN title_cases c ON c.landed = ragione_sociale
LEFT JOIN title_cases m ON m.landed = responsabile
LEFT JOIN manager_name_mapping ON nominativo_responsabile_originale = m.titled
LEFT JOIN dim_manager d USING (nominativo_responsabile)
WHERE op <> 'delete' AND importo IS NOT NULL
