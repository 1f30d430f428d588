-- uses: cleansing_modes
SELECT clean AS nominativo_responsabile, original AS nominativo_responsabile_originale
FROM cleansing_modes
WHERE title_rule = 'regex' AND ignore_case
