SELECT update_id, id, (count(*) FILTER (op <> 'delete') OVER in_order)::INTEGER AS version_no,
    changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current,
    importo, settore_dipartimento_area, responsabile, ragione_sociale, durata_dal, durata_al
FROM (SELECT DISTINCT * FROM collaborazione_updates WHERE id IS NOT NULL)
WINDOW in_order AS (PARTITION BY id ORDER BY changed_at, update_id)
QUALIFY op <> 'delete'
