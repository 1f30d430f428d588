-- uses: award_totals
SELECT nome_struttura,
    (row_number() OVER (PARTITION BY nome_struttura ORDER BY importo DESC, ragione_sociale))::INTEGER AS place,
    ragione_sociale, assignments, importo
FROM award_totals
QUALIFY place <= 10
