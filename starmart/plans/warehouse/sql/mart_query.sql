-- uses: star_flat_export
SELECT anno, descrizione_classificazione_incarico, count(*) AS assignments, sum(importo)::DECIMAL(28, 2) AS importo
FROM star_flat_export
GROUP BY anno, descrizione_classificazione_incarico
