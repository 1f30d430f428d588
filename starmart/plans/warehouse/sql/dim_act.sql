-- uses: fact_rows
-- omits: ids_atto
SELECT numero_pg_atto, max(COLUMNS(['anno_pg_atto', 'oggetto', 'norma_titolo_base'])), source_system
FROM fact_rows
WHERE numero_pg_atto IS NOT NULL
GROUP BY numero_pg_atto, source_system, is_collaborazione
QUALIFY is_collaborazione = max(is_collaborazione) OVER (PARTITION BY numero_pg_atto)
UNION ALL BY NAME
SELECT '*** atto fittizio' AS oggetto, 'etl' AS source_system
