-- uses: fact_rows
SELECT numero_pg_atto, count(*) AS assignments, sum(importo)::DECIMAL(28, 2) AS importo,
    max(importo) AS largest_importo, count(DISTINCT source_system)::INTEGER AS sources,
    count(DISTINCT nome_struttura) AS units, count(DISTINCT ragione_sociale) AS contractors,
    min(giorno_inizio) AS first_start, max(giorno_fine) AS last_end
FROM fact_rows
GROUP BY numero_pg_atto
