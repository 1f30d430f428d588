-- uses: landing_upsert, title_cases
SELECT coalesce(titled, '*** struttura fittizia') AS nome_struttura, count(*) AS assignments,
    sum(importo)::DECIMAL(28, 2) AS importo
FROM landing_upsert LEFT JOIN title_cases ON landed = settore_dipartimento_area
WHERE importo IS NOT NULL
GROUP BY titled
