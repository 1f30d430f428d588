-- uses: calendar_days
SELECT ids_giorno AS ids_giorno_fine, giorno AS giorno_fine, mese AS mese_fine, anno AS anno_fine,
    nome_mese AS nome_mese_fine, trimestre AS trimestre_fine, giorno_settimana AS giorno_settimana_fine, source_system
FROM calendar_days
WHERE role = 'end'
