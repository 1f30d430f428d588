SELECT * FROM (
    SELECT *, unnest([
        if(data_inizio_incarico > data_fine_incarico, 'warning: data fine minore di data inizio', NULL),
        if(coalesce(responsabile_della_struttura_conferente, '') = '', 'warning: responsabile mancante', NULL),
        if(compenso_previsto IS NULL, 'error: importo mancante', NULL)
    ]) AS error_code
    FROM lt_incarichi_conferiti
)
WHERE error_code IS NOT NULL
