-- uses: fact_rows
WITH starts AS (
    SELECT ragione_sociale, giorno_inizio, max(giorno_fine) AS last_day, count(*) AS n, sum(importo) AS amount,
        max(max(giorno_fine)) OVER (
            PARTITION BY ragione_sociale ORDER BY giorno_inizio ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS covered_until
    FROM fact_rows
    WHERE ragione_sociale IS NOT NULL AND durata_giorni IS NOT NULL
    GROUP BY ragione_sociale, giorno_inizio
), runs AS (
    SELECT *, count(*) FILTER (giorno_inizio > covered_until + 1)
        OVER (PARTITION BY ragione_sociale ORDER BY giorno_inizio) AS run
    FROM starts
)
SELECT ragione_sociale, min(giorno_inizio) AS period_start, max(last_day) AS period_end,
    (period_end - period_start + 1)::INTEGER AS period_days, sum(n)::BIGINT AS assignments,
    sum(amount)::DECIMAL(28, 2) AS importo
FROM runs
GROUP BY ragione_sociale, run
