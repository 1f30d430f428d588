-- uses: fact_rows
SELECT CASE grouping(anno, trimestre, mese) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END
        AS grain,
    anno, trimestre, mese, count(*) AS assignments,
    sum(if(is_collaborazione, importo, 0))::DECIMAL(28, 2) AS importo_collaborazione,
    sum(if(is_collaborazione, 0, importo))::DECIMAL(28, 2) AS importo_conferiti,
    sum(importo)::DECIMAL(28, 2) AS importo
FROM (
    SELECT *, coalesce(year(giorno_inizio), 1900)::INTEGER AS anno, coalesce(month(giorno_inizio), 1)::INTEGER AS mese,
        coalesce('q' || quarter(giorno_inizio), '*** trimestre fittizio') AS trimestre
    FROM fact_rows
)
GROUP BY ROLLUP (anno, trimestre, mese)
HAVING count(*) > 0
