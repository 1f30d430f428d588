-- uses: fact_rows
SELECT source_system, current_code AS id_classificazione_incarico, count(*) AS fact_rows,
    sum(importo)::DECIMAL(28, 2) AS importo
FROM fact_rows
WHERE current_code IS NOT NULL AND known_code IS NULL
GROUP BY source_system, current_code
