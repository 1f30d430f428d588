-- uses: fact_rows
-- omits: forecast
WITH months AS (
    SELECT DISTINCT nome_struttura, make_date(2024, unnest(range(1, 13)), 1) AS month_start
    FROM fact_rows WHERE nome_struttura IS NOT NULL AND year(giorno_inizio) < 2024
)
SELECT m.nome_struttura, month_start, count(f.importo) AS assignments
FROM months m
LEFT JOIN fact_rows f ON f.nome_struttura = m.nome_struttura AND date_trunc('month', giorno_inizio) = month_start
GROUP BY m.nome_struttura, month_start
