WITH totals AS (
    SELECT sum(importo) AS importo, 'incarichi di collaborazione' AS source_system FROM lt_incarichi_di_collaborazione
    UNION ALL
    SELECT sum(compenso_previsto), 'incarichi conferiti' FROM lt_incarichi_conferiti
)
SELECT importo::DECIMAL(28, 2) AS importo, source_system,
    unnest(if(importo IS NULL, ['landing'], ['landing', 'integration', 'dwh'])) AS layer
FROM totals
