-- uses: landed_rows
-- omits: predicted_code
SELECT source_system, id_incarico, current_code AS known_code, (id_incarico % 5 = 0) IS TRUE AS held_out
FROM landed_rows
