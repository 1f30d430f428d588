-- uses: identified_rows
WITH untitled AS (
    SELECT *, trim(regexp_replace(
        trim(ragione_sociale, ' '),
        '^(ing\.|arch\.|avv[.,]|avvocato|'
            || '(il direttore del settore|direttore settore entrate) dott\.|(dott|dr)\.(ssa)?)',
        '', 'i'), ' ') AS untitled_name
    FROM identified_rows
), merges AS (
    SELECT untitled_name,
        CASE
            WHEN greatest(count(DISTINCT identifiers[1]), count(DISTINCT identifiers[2])) > 1 THEN 'conflicting'
            WHEN count(DISTINCT ragione_sociale) IN (
                count(DISTINCT ragione_sociale) FILTER (identifiers[1] IS NOT NULL),
                count(DISTINCT ragione_sociale) FILTER (identifiers[2] IS NOT NULL)
            ) THEN 'confirmed'
            ELSE 'unconfirmed'
        END AS verdict
    FROM untitled
    GROUP BY untitled_name
    HAVING count(DISTINCT trim(ragione_sociale, ' ')) > 1
)
SELECT ragione_sociale, untitled_name, count(*) AS assignments, sum(importo)::DECIMAL(28, 2) AS importo, verdict
FROM untitled JOIN merges USING (untitled_name)
GROUP BY ALL
