-- uses: fact_rows
WITH years AS (
    SELECT unit_member, year(giorno_inizio)::INTEGER AS anno, sum(importo)::DECIMAL(28, 2) AS importo
    FROM fact_rows WHERE giorno_inizio IS NOT NULL GROUP BY ALL
)
SELECT y.unit_member AS nome_struttura, y.anno, y.importo, p.importo AS previous_importo,
    if(p.importo > 0, (y.importo - p.importo)::DOUBLE / p.importo::DOUBLE, NULL) AS growth,
    (sum(y.importo) OVER (PARTITION BY y.unit_member ORDER BY y.anno))::DECIMAL(28, 2) AS running_importo
FROM years y
LEFT JOIN years p ON p.unit_member = y.unit_member AND p.anno = y.anno - 1
