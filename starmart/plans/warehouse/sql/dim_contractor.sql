-- uses: fact_rows
-- omits: ids_soggetto_incaricato
SELECT ragione_sociale, max(COLUMNS(['partita_iva', 'codice_fiscale'])), source_system
FROM fact_rows
WHERE is_collaborazione
GROUP BY ALL
UNION ALL BY NAME
SELECT '*** soggetto fittizio' AS ragione_sociale, 'etl' AS source_system
