SELECT source_system, id, count(*) AS row_count, count(DISTINCT content) AS distinct_rows,
    CASE WHEN id IS NULL THEN 'null_key' WHEN distinct_rows = 1 THEN 'repeated_row' ELSE 'conflicting_rows' END
        AS violation
FROM (
    SELECT 'incarichi di collaborazione' AS source_system, id, to_json(a) AS content
    FROM lt_incarichi_di_collaborazione a
    UNION ALL
    SELECT 'incarichi conferiti', id, to_json(b) FROM lt_incarichi_conferiti b
)
GROUP BY source_system, id
HAVING id IS NULL OR count(*) > 1
