-- uses: landed_rows
-- omits: estimated_importo
SELECT source_system, id_incarico, importo, (id_incarico % 5 = 0) IS TRUE AS held_out FROM landed_rows
