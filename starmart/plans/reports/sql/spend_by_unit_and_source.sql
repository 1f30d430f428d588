-- uses: fact_rows
SELECT unit_member AS nome_struttura, source_system, count(*) AS assignments, sum(importo)::DECIMAL(28, 2) AS importo
FROM fact_rows
GROUP BY unit_member, source_system
