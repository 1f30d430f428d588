-- uses: cleansed_fact_rows
WITH managers AS (
    SELECT nome_struttura, year(giorno_inizio)::INTEGER AS anno, nullif(clean, '') AS manager,
        count(*) AS row_count, sum(importo)::DECIMAL(28, 2) AS importo
    FROM cleansed_fact_rows
    GROUP BY 1, 2, 3
), leaders AS (
    SELECT *, row_count / sum(row_count) OVER (PARTITION BY nome_struttura, anno) AS share
    FROM managers
    WHERE manager IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY nome_struttura, anno ORDER BY row_count DESC, manager) = 1
)
SELECT unnamed.nome_struttura, unnamed.anno, unnamed.row_count AS unnamed_rows, unnamed.importo AS unnamed_importo,
    leaders.manager AS suggested_manager, leaders.share AS suggested_share
FROM managers unnamed
LEFT JOIN leaders ON leaders.nome_struttura = unnamed.nome_struttura AND leaders.anno IS NOT DISTINCT FROM unnamed.anno
WHERE unnamed.manager IS NULL
