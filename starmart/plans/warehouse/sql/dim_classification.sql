-- uses: fact_rows
-- omits: ids_classificazione_incarico
SELECT landed_code AS id_classificazione_incarico, max(COLUMNS(['descrizione_classificazione_incarico'])), source_system
FROM fact_rows
WHERE is_collaborazione
GROUP BY ALL
UNION ALL
SELECT NULL, '*** classificazione fittizia', 'etl'
