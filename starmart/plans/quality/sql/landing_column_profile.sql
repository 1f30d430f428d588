WITH landing_columns AS (
    SELECT 'incarichi di collaborazione' AS source_system, column_name, column_type = 'VARCHAR' AS is_text
    FROM (DESCRIBE lt_incarichi_di_collaborazione)
    UNION ALL
    SELECT 'incarichi conferiti', column_name, column_type = 'VARCHAR' FROM (DESCRIBE lt_incarichi_conferiti)
), cells AS (
    SELECT 'incarichi di collaborazione' AS source_system, *, true AS present
    FROM (SELECT COLUMNS(*)::VARCHAR FROM lt_incarichi_di_collaborazione)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'incarichi conferiti', *, true
    FROM (SELECT COLUMNS(*)::VARCHAR FROM lt_incarichi_conferiti)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT source_system, column_name, count(present) AS row_count, count(present) - count(value) AS null_rows,
    count(DISTINCT value) AS distinct_values,
    if(is_text, count(*) FILTER (value = ''), NULL) AS empty_rows,
    if(is_text, count(*) FILTER (regexp_full_match(value, ' +')), NULL) AS space_rows,
    if(is_text, max(length(value)), NULL)::INTEGER AS max_length
FROM landing_columns LEFT JOIN cells USING (source_system, column_name)
GROUP BY source_system, column_name, is_text
