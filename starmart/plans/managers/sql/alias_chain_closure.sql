WITH RECURSIVE rules AS (
    SELECT lower(variant_name) AS variant, lower(arg_min(canonical_name, rule_no)) AS target
    FROM manager_aliases GROUP BY 1
), walk(variant_name, name, hops) AS (
    SELECT variant, variant, 0 FROM rules
    UNION ALL
    SELECT variant_name, target, hops + 1
    FROM walk JOIN rules ON variant = name AND target <> name
    WHERE hops <= (SELECT count(*) FROM rules)
)
SELECT variant AS variant_name, name AS final_name, hops, name IS NULL AS in_cycle
FROM rules
LEFT JOIN (FROM walk WHERE name NOT IN (SELECT variant FROM rules WHERE target <> variant)) ends
    ON ends.variant_name = variant
