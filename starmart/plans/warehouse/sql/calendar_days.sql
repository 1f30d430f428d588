-- uses: fact_rows
-- The members of both calendars, told apart by their role.
SELECT DISTINCT role, strftime(giorno, '%Y%m%d')::INTEGER AS ids_giorno, giorno,
    month(giorno)::INTEGER AS mese, year(giorno)::INTEGER AS anno,
    ['gennaio', 'febbraio', 'marzo', 'aprile', 'maggio', 'giugno', 'luglio', 'agosto', 'settembre', 'ottobre',
        'novembre', 'dicembre'][month(giorno)] AS nome_mese,
    'q' || quarter(giorno) AS trimestre,
    ['lunedì', 'martedì', 'mercoledì', 'giovedì', 'venerdì', 'sabato', 'domenica'][isodow(giorno)] AS giorno_settimana,
    'etl' AS source_system
FROM (SELECT unnest(['start', 'end']) AS role, unnest([giorno_inizio, giorno_fine]) AS giorno FROM fact_rows)
WHERE giorno IS NOT NULL
UNION ALL
SELECT unnest(['start', 'end']), -1, DATE '1900-01-01', 1, 1900,
    '*** mese fittizio', '*** trimestre fittizio', '*** giorno fittizio', 'etl'
