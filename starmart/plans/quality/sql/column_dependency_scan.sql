WITH scanned AS (
    SELECT * FROM unnest(['n_pg_atto', 'anno_pg_atto', 'oggetto', 'norma_o_titolo', 'classificazione_incarichi',
        'descrizione_classificazione_incarichi', 'ragione_sociale', 'partita_iva', 'codice_fiscale']) names(name)
), cells AS MATERIALIZED (
    FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM lt_incarichi_di_collaborazione)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_no))))
    WHERE name IN (FROM scanned)
), value_pairs AS (
    SELECT a.name AS determinant, b.name AS dependent, a.value, count(*) AS n
    FROM cells a JOIN cells b USING (row_no) GROUP BY a.name, b.name, a.value, b.value
), per_key AS (
    SELECT determinant, dependent, count(*) AS dependents, sum(n) - max(n) AS minority
    FROM value_pairs GROUP BY determinant, dependent, value
)
SELECT a.name AS determinant, b.name AS dependent, count(dependents) AS key_count,
    coalesce(sum(dependents), 0)::BIGINT AS pair_count, count(*) FILTER (dependents > 1) AS violating_keys,
    coalesce(sum(minority), 0)::BIGINT AS violating_rows
FROM scanned a
JOIN scanned b ON a.name <> b.name
LEFT JOIN per_key ON per_key.determinant = a.name AND per_key.dependent = b.name
GROUP BY a.name, b.name
