-- uses: cleansed_fact_rows
WITH mentions AS (
    SELECT is_collaborazione, unnest(range(1, 5)) AS position,
        unnest([numero_pg_atto::VARCHAR, landed_code, nome_struttura, clean]) AS member
    FROM cleansed_fact_rows
), members AS (
    SELECT position, bool_or(is_collaborazione) AS in_first, bool_or(NOT is_collaborazione) AS in_second
    FROM mentions WHERE member IS NOT NULL GROUP BY position, member
)
SELECT dimension, count(*) FILTER (NOT in_second) AS only_collaborazione,
    count(*) FILTER (NOT in_first) AS only_conferiti, count(*) FILTER (in_first AND in_second) AS in_both
FROM unnest(['atto', 'classificazione_incarico', 'struttura', 'responsabile']) WITH ORDINALITY d(dimension, position)
LEFT JOIN members USING (position)
GROUP BY dimension
