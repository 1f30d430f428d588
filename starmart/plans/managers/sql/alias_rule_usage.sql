-- uses: cleansed_fact_rows
SELECT a.rule_no, a.variant_name, a.canonical_name,
    count(DISTINCT f.original) AS spellings, count(f.original) AS fact_rows,
    CASE WHEN a.rule_no > min(a.rule_no) OVER (PARTITION BY lower(a.variant_name)) THEN 'shadowed'
        WHEN count(f.original) > 0 THEN 'used' ELSE 'unused' END AS status
FROM manager_aliases a
LEFT JOIN cleansed_fact_rows f ON f.rule_no = a.rule_no
GROUP BY a.rule_no, a.variant_name, a.canonical_name
