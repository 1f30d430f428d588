WITH declared AS (
    SELECT *, regexp_extract(lower(durata_incarico), '^ *([0-9]{1,6}) *([a-z]+) *$', ['number', 'word']) AS parts
    FROM lt_incarichi_conferiti WHERE compenso_previsto IS NOT NULL
)
SELECT id, durata_incarico,
    try_cast(parts.number AS INTEGER) * CASE WHEN parts.word IN ('giorno', 'giorni', 'gg') THEN 1
        WHEN parts.word IN ('mese', 'mesi') THEN 30 WHEN parts.word IN ('anno', 'anni') THEN 365 END AS declared_days,
    if(data_inizio_incarico <= data_fine_incarico, data_fine_incarico - data_inizio_incarico, NULL)::INTEGER
        AS durata_giorni,
    declared_days - durata_giorni AS difference_days
FROM declared
