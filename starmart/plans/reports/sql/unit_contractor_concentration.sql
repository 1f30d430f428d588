-- uses: award_totals
WITH shares AS (
    SELECT nome_struttura, paid, sum(paid) OVER (PARTITION BY nome_struttura) AS overall,
        paid::DOUBLE / overall::DOUBLE AS share,
        sum(paid) OVER (PARTITION BY nome_struttura ORDER BY paid DESC, ragione_sociale) - paid AS paid_before
    FROM award_totals WHERE paid IS NOT NULL
)
SELECT nome_struttura, count(*) AS contractors, sum(paid)::DECIMAL(28, 2) AS importo, max(share) AS top_share,
    sum(share * share) AS concentration, count(*) FILTER (2 * paid_before < overall) AS contractors_for_half
FROM shares
GROUP BY nome_struttura
