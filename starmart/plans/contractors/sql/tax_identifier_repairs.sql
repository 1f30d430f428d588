-- uses: fact_rows, tax_identifier_check
WITH published AS (
    SELECT ragione_sociale, column_name, tax_id, status, count(*) AS row_count
    FROM (
        SELECT ragione_sociale, unnest(['partita_iva', 'codice_fiscale']) AS column_name,
            unnest([partita_iva, codice_fiscale]) AS tax_id
        FROM fact_rows
    )
    JOIN tax_identifier_check USING (column_name, tax_id)
    GROUP BY ALL
), kept AS (
    FROM published QUALIFY tax_id = max(tax_id) OVER (PARTITION BY ragione_sociale, column_name)
), proposed AS (
    FROM published WHERE status = 'valid'
    QUALIFY row_number() OVER (PARTITION BY ragione_sociale, column_name ORDER BY row_count DESC, tax_id) = 1
)
SELECT ragione_sociale, column_name, kept.tax_id AS kept_id, kept.status AS kept_status,
    proposed.tax_id AS proposed_id, proposed.row_count AS proposed_rows
FROM kept JOIN proposed USING (ragione_sociale, column_name)
WHERE kept.status <> 'valid'
