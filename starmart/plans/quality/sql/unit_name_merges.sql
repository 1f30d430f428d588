-- uses: fact_rows
SELECT nome_struttura,
    first_value(nome_struttura) OVER (
        PARTITION BY regexp_extract_all(lower(strip_accents(nome_struttura)), '[\p{L}\p{Nd}]+')
        ORDER BY count(*) DESC, nome_struttura
    ) AS suggested_name,
    count(*) AS assignments, sum(importo)::DECIMAL(28, 2) AS importo
FROM fact_rows
WHERE nome_struttura IS NOT NULL
GROUP BY nome_struttura
QUALIFY nome_struttura <> suggested_name
