-- uses: identified_rows, contractor_entities
WITH votes AS (
    SELECT entity_name, ragione_sociale AS name, identifiers[1] AS vat, identifiers[2] AS tax, importo,
        count(name) OVER (PARTITION BY entity_name, name) AS name_votes,
        count(vat) OVER (PARTITION BY entity_name, vat) AS vat_votes,
        count(tax) OVER (PARTITION BY entity_name, tax) AS tax_votes
    FROM identified_rows JOIN contractor_entities USING (ragione_sociale)
)
SELECT entity_name, first(name ORDER BY name_votes DESC, name) AS ragione_sociale,
    first(vat ORDER BY vat_votes DESC, vat) AS partita_iva, first(tax ORDER BY tax_votes DESC, tax) AS codice_fiscale,
    count(DISTINCT name) AS names, count(*) AS assignments, sum(importo)::DECIMAL(28, 2) AS importo
FROM votes
GROUP BY entity_name
