-- uses: cleansing_modes
SELECT original AS nominativo_responsabile_originale, title_rule, ignore_case, clean AS nominativo_responsabile
FROM cleansing_modes
