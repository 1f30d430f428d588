-- uses: fact_rows
SELECT unit_member AS nome_struttura, giorno,
    (sum(sum(step)) OVER (PARTITION BY unit_member ORDER BY giorno))::BIGINT AS active, sum(step)::BIGINT AS delta
FROM (
    SELECT unit_member, unnest([giorno_inizio, giorno_fine + 1]) AS giorno, unnest([1, -1]) AS step
    FROM fact_rows WHERE durata_giorni IS NOT NULL
)
GROUP BY unit_member, giorno
HAVING sum(step) <> 0
