-- uses: cleansed_fact_rows
SELECT coalesce(clean, '*** responsabile fittizio') AS nominativo_responsabile,
    count(*) AS assignments, sum(importo)::DECIMAL(28, 2) AS importo, count(DISTINCT original) AS spellings,
    count(DISTINCT nome_struttura) AS units, count(DISTINCT ragione_sociale) AS contractors,
    min(giorno_inizio) AS first_start, max(giorno_inizio) AS last_start
FROM cleansed_fact_rows
GROUP BY clean
