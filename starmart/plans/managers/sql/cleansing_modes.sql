-- uses: fact_rows, title_cases
-- Every original manager name in every mode, with its clean name and the correction that fired.
WITH originals AS (
    SELECT DISTINCT nominativo_responsabile AS original,
        'ing\.|arch\.|avv\.|avv,|avvocato|il direttore del settore dott\.|direttore settore entrate dott\.'
            || '|dott\.ssa|dott\.|dr\.ssa|dr\.' AS titles
    FROM fact_rows
    WHERE trim(nominativo_responsabile, ' ') <> ''
), modes AS (
    SELECT *, unnest(['regex', 'regex', 'prefix', 'prefix']) AS title_rule,
        unnest([true, false, true, false]) AS ignore_case
    FROM originals
), stripped AS (
    SELECT original, title_rule, ignore_case, if(ignore_case, '(?i)', '') AS flags,
        trim(if(title_rule = 'regex',
            regexp_replace(original, titles, '', 'gi'),
            regexp_replace(original, flags || '^(' || titles || ')', '')), ' ') AS untitled,
        regexp_replace(untitled, flags || 'a\.i\.?$', '') AS bare
    FROM modes
)
SELECT original, title_rule, ignore_case, trim(coalesce(t.titled, bare), ' ') AS clean, rule_no
FROM stripped
LEFT JOIN manager_aliases a
    ON lower(variant_name) = lower(untitled) AND bare = untitled AND (ignore_case OR variant_name = untitled)
LEFT JOIN title_cases t ON t.landed = a.canonical_name
QUALIFY row_number() OVER (PARTITION BY original, title_rule, ignore_case ORDER BY rule_no) = 1
