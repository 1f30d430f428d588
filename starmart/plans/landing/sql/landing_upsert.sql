-- uses: final_changes
SELECT * FROM lt_incarichi_di_collaborazione ANTI JOIN final_changes USING (id)
UNION ALL
SELECT * EXCLUDE (update_id, op, changed_at, received_at) FROM final_changes WHERE op <> 'delete'
