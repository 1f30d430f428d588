-- Every name in the tables with its title-cased form.
SELECT landed, coalesce(array_to_string(list_transform(
    regexp_extract_all(landed, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'),
    lambda run: upper(run[1]) || lower(run[2:])), ''), '') AS titled
FROM (
    SELECT unnest([settore_dipartimento_area, responsabile, ragione_sociale]) FROM lt_incarichi_di_collaborazione
    UNION SELECT unnest([struttura_conferente, responsabile_della_struttura_conferente]) FROM lt_incarichi_conferiti
    UNION SELECT unnest([settore_dipartimento_area, responsabile, ragione_sociale]) FROM collaborazione_updates
    UNION SELECT canonical_name FROM manager_aliases
) names(landed)
WHERE landed IS NOT NULL
