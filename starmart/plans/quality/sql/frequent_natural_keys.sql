SELECT column_name, key_value, count(*) AS row_estimate
FROM (
    SELECT unnest(['n_pg_atto', 'settore_dipartimento_area', 'ragione_sociale', 'partita_iva']) AS column_name,
        unnest([n_pg_atto::VARCHAR, settore_dipartimento_area, ragione_sociale, partita_iva]) AS key_value
    FROM lt_incarichi_di_collaborazione
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) * 500 >= (SELECT count(*) FROM lt_incarichi_di_collaborazione)
