-- uses: fact_rows, cleansing_modes
-- The fact rows with the default mode's clean manager name.
SELECT f.*, m.original, m.clean, m.rule_no
FROM fact_rows f
LEFT JOIN cleansing_modes m ON m.original = f.nominativo_responsabile AND m.title_rule = 'regex' AND m.ignore_case
