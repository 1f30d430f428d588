SELECT * FROM (
    SELECT *, unnest([
        if(durata_dal > durata_al, 'warning: data fine minore di data inizio', NULL),
        if(coalesce(responsabile, '') = '', 'warning: responsabile mancante', NULL),
        if(importo IS NULL, 'error: importo mancante', NULL)
    ]) AS error_code
    FROM lt_incarichi_di_collaborazione
)
WHERE error_code IS NOT NULL
