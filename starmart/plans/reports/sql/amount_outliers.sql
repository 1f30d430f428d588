-- uses: fact_rows
WITH medians AS (
    SELECT current_code AS code, list(importo ORDER BY importo)[(count(*) + 1) // 2] AS median_importo
    FROM fact_rows WHERE importo > 0 GROUP BY current_code
)
SELECT source_system, id_incarico, current_code AS id_classificazione_incarico, importo, median_importo
FROM fact_rows JOIN medians ON code IS NOT DISTINCT FROM current_code
WHERE importo > 20 * median_importo::DECIMAL(28, 2)
