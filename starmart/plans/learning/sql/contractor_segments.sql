-- uses: fact_rows
-- omits: segment
SELECT ragione_sociale, count(*) AS assignments, sum(importo)::DECIMAL(28, 2) AS importo,
    count(DISTINCT nome_struttura) AS units
FROM fact_rows
WHERE importo > 0 AND ragione_sociale IS NOT NULL
GROUP BY ragione_sociale
