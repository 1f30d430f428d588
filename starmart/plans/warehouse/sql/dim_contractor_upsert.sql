-- uses: dim_contractor, title_cases
-- omits: ids_soggetto_incaricato, previous_key
WITH mentions AS (
    SELECT ragione_sociale, partita_iva AS vat, codice_fiscale AS tax, true AS stored FROM dim_contractor
    UNION ALL
    SELECT titled, partita_iva, codice_fiscale, false
    FROM collaborazione_updates LEFT JOIN title_cases ON landed = ragione_sociale
    WHERE op <> 'delete' AND importo IS NOT NULL
)
SELECT ragione_sociale, max(vat) AS partita_iva, max(tax) AS codice_fiscale,
    CASE WHEN NOT bool_or(stored) THEN 'inserted'
        WHEN max(vat) IS DISTINCT FROM max(vat) FILTER (stored) THEN 'updated'
        WHEN max(tax) IS DISTINCT FROM max(tax) FILTER (stored) THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM mentions
GROUP BY ragione_sociale
