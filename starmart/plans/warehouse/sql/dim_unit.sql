-- uses: fact_rows
-- omits: ids_struttura
SELECT nome_struttura, first(source_system ORDER BY is_collaborazione DESC) AS source_system
FROM fact_rows
WHERE nome_struttura IS NOT NULL
GROUP BY nome_struttura
UNION ALL
SELECT '*** struttura fittizia', 'etl'
