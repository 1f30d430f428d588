-- uses: identified_rows
WITH RECURSIVE holders AS (
    SELECT DISTINCT ragione_sociale AS name, unnest(identifiers) AS identifier FROM identified_rows
), links AS (
    SELECT DISTINCT a.name, b.name AS other FROM holders a JOIN holders b USING (identifier)
), reached(name, other) AS (
    SELECT name, name FROM holders
    UNION
    SELECT reached.name, links.other FROM reached JOIN links ON links.name = reached.other
)
SELECT name AS ragione_sociale, min(other) AS entity_name, count(*) AS entity_size FROM reached GROUP BY name
