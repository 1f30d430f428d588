-- uses: fact_rows
SELECT known_code AS id_classificazione_incarico, count(*) AS assignments, sum(importo)::DECIMAL(28, 2) AS importo,
    count(durata_giorni) AS with_duration, avg(durata_giorni) AS mean_days,
    list(durata_giorni ORDER BY durata_giorni NULLS LAST)[(count(durata_giorni) + 1) // 2] AS median_days,
    list(durata_giorni ORDER BY durata_giorni NULLS LAST)[(9 * count(durata_giorni) + 9) // 10] AS p90_days
FROM fact_rows
GROUP BY known_code
