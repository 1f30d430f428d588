-- uses: landing_upsert
WITH both_loads AS (
    SELECT *, -1 AS sign FROM lt_incarichi_di_collaborazione UNION ALL SELECT *, 1 FROM landing_upsert
), cells AS (
    SELECT id, unnest(range(18)) AS position,
        unnest(list_value(UNPACK(alias(COLUMNS(* EXCLUDE (id, sign)))))) AS name,
        unnest(list_value(UNPACK(COLUMNS(* EXCLUDE (id, sign))::VARCHAR))) AS value
    FROM both_loads
), differing AS (
    SELECT id, list(name ORDER BY position) AS names
    FROM (SELECT id, name, position FROM cells GROUP BY ALL HAVING count(DISTINCT [value]) > 1)
    GROUP BY id
), counted AS (
    SELECT id, count(*) FILTER (sign < 0) AS rows_before, count(*) FILTER (sign > 0) AS rows_after,
        coalesce(sum(sign * importo::DECIMAL(28, 2)), 0)::DECIMAL(28, 2) AS importo_delta
    FROM both_loads WHERE id IN (SELECT id FROM collaborazione_updates) GROUP BY id
)
SELECT id, CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' ELSE 'changed' END AS outcome,
    rows_before, rows_after, importo_delta, coalesce(if(outcome = 'changed', names, NULL), []) AS changed_columns
FROM counted LEFT JOIN differing USING (id)
WHERE rows_before <> rows_after OR names IS NOT NULL
