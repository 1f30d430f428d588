-- uses: fact_rows
WITH counted AS (
    SELECT is_collaborazione, numero_pg_atto, nome_struttura, giorno_inizio, giorno_fine, importo, count(*) AS n
    FROM fact_rows GROUP BY ALL
)
SELECT numero_pg_atto, nome_struttura, giorno_inizio, giorno_fine, importo,
    a.n AS rows_collaborazione, b.n AS rows_conferiti, (importo * least(a.n, b.n))::DECIMAL(28, 2) AS double_counted
FROM counted a JOIN counted b USING (numero_pg_atto, nome_struttura, giorno_inizio, giorno_fine, importo)
WHERE a.is_collaborazione AND NOT b.is_collaborazione
