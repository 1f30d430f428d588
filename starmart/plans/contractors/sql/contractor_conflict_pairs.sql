-- uses: contractor_variants, dim_contractor
SELECT ragione_sociale, a.partita_iva AS a_partita_iva, a.codice_fiscale AS a_codice_fiscale,
    b.partita_iva AS b_partita_iva, b.codice_fiscale AS b_codice_fiscale,
    d.partita_iva AS dim_partita_iva, d.codice_fiscale AS dim_codice_fiscale
FROM contractor_variants a
JOIN contractor_variants b USING (ragione_sociale)
JOIN dim_contractor d USING (ragione_sociale)
WHERE [a.partita_iva, a.codice_fiscale] <> [b.partita_iva, b.codice_fiscale]
