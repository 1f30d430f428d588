-- uses: cleansed_fact_rows
SELECT row_number() OVER (ORDER BY clean) AS ids_responsabile, clean AS nominativo_responsabile,
    first(source_system ORDER BY is_collaborazione DESC) AS source_system
FROM cleansed_fact_rows
WHERE clean IS NOT NULL
GROUP BY clean
UNION ALL
SELECT -1, '*** responsabile fittizio', 'etl'
