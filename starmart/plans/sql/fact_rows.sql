-- uses: landed_rows
-- The rows with an amount; known_code is the current code if the classification dimension has it.
SELECT *, if(current_code IN (
    SELECT classificazione_incarichi FROM lt_incarichi_di_collaborazione WHERE importo IS NOT NULL
), current_code, NULL) AS known_code
FROM landed_rows
WHERE importo IS NOT NULL
