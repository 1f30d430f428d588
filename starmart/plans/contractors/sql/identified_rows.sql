-- uses: fact_rows
-- The rows that name a contractor, with their usable identifiers.
SELECT ragione_sociale, importo, list_transform([partita_iva, codice_fiscale], lambda landed: if(
    regexp_full_match(landed, ' *([0-9]{11}|[0-9A-Za-z]{16}) *'), nullif(upper(trim(landed, ' ')), '00000000000'), NULL
)) AS identifiers
FROM fact_rows
WHERE trim(ragione_sociale, ' ') <> ''
