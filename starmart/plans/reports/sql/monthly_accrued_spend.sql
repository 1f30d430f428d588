-- uses: fact_rows
WITH months AS (
    SELECT source_system, importo, giorno_inizio, giorno_fine, unnest(generate_series(
        date_trunc('month', giorno_inizio), date_trunc('month', giorno_fine), INTERVAL 1 MONTH))::DATE AS month_start
    FROM fact_rows WHERE durata_giorni IS NOT NULL
)
SELECT source_system, month_start, count(*) AS assignments,
    fsum(importo::DOUBLE * (least(giorno_fine, last_day(month_start)) - greatest(giorno_inizio, month_start) + 1)
        / (giorno_fine - giorno_inizio + 1)) AS accrued
FROM months
GROUP BY source_system, month_start
