-- uses: fact_rows
-- What each unit has awarded to each contractor.
SELECT nome_struttura, ragione_sociale, count(*) AS assignments, sum(importo)::DECIMAL(28, 2) AS importo,
    sum(importo) FILTER (importo > 0) AS paid
FROM fact_rows
WHERE nome_struttura IS NOT NULL AND ragione_sociale IS NOT NULL
GROUP BY nome_struttura, ragione_sociale
