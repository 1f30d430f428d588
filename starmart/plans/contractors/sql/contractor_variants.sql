-- uses: fact_rows
WITH shown AS (
    SELECT ragione_sociale, coalesce(partita_iva, '***missing') AS vat, coalesce(codice_fiscale, '***missing') AS tax,
        vat = coalesce(max(partita_iva) OVER name, '***missing')
            AND tax = coalesce(max(codice_fiscale) OVER name, '***missing') AS survives
    FROM fact_rows WHERE is_collaborazione
    WINDOW name AS (PARTITION BY ragione_sociale)
)
SELECT ragione_sociale, vat AS partita_iva, tax AS codice_fiscale, count(*) AS assignments,
    count(*) OVER (PARTITION BY ragione_sociale) AS variants, survives
FROM shown
GROUP BY ragione_sociale, vat, tax, survives
