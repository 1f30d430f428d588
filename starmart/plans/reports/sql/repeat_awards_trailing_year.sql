-- uses: fact_rows
SELECT nome_struttura, ragione_sociale, giorno_inizio AS giorno, sum(importo)::DECIMAL(28, 2) AS day_importo,
    (sum(count(*)) OVER last_year)::BIGINT AS trailing_assignments,
    (sum(sum(importo)) OVER last_year)::DECIMAL(28, 2) AS trailing_importo
FROM fact_rows
WHERE nome_struttura IS NOT NULL AND ragione_sociale IS NOT NULL AND giorno_inizio IS NOT NULL
GROUP BY nome_struttura, ragione_sociale, giorno_inizio
WINDOW last_year AS (
    PARTITION BY nome_struttura, ragione_sociale ORDER BY giorno_inizio - DATE '1970-01-01' RANGE 364 PRECEDING
)
QUALIFY trailing_assignments >= 2
