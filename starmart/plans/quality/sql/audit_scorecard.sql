-- uses: landed_rows
SELECT source_system, nome_struttura, count(*) AS landing_rows, count(*) FILTER (inverted) AS inverted_dates,
    count(*) FILTER (unmanaged) AS missing_manager, count(*) - count(importo) AS missing_amount,
    count(importo) FILTER (NOT inverted AND NOT unmanaged) AS clean_rows, count(importo) AS loaded_rows
FROM (
    SELECT *, (giorno_inizio > giorno_fine) IS TRUE AS inverted, coalesce(nominativo_responsabile, '') = '' AS unmanaged
    FROM landed_rows
)
GROUP BY source_system, nome_struttura
