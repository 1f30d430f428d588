-- uses: fact_rows, dim_act, dim_classification, dim_contractor
WITH attributes(dimension, attribute) AS (
    VALUES ('atto', 'anno_pg_atto'), ('atto', 'oggetto'), ('atto', 'norma_titolo_base'),
        ('classificazione_incarico', 'descrizione_classificazione_incarico'),
        ('soggetto_incaricato', 'partita_iva'), ('soggetto_incaricato', 'codice_fiscale')
), compared(member, importo, attribute, overruled) AS (
    SELECT numero_pg_atto::VARCHAR, importo, unnest(['anno_pg_atto', 'oggetto', 'norma_titolo_base']), unnest([
        nullif(f.anno_pg_atto, d.anno_pg_atto)::VARCHAR, nullif(f.oggetto, d.oggetto),
        nullif(f.norma_titolo_base, d.norma_titolo_base)
    ]) IS NOT NULL
    FROM fact_rows f JOIN dim_act d USING (numero_pg_atto)
    UNION ALL
    SELECT landed_code, importo, 'descrizione_classificazione_incarico',
        nullif(f.descrizione_classificazione_incarico, d.descrizione_classificazione_incarico) IS NOT NULL
    FROM fact_rows f JOIN dim_classification d ON d.id_classificazione_incarico = f.landed_code
    UNION ALL
    SELECT ragione_sociale, importo, unnest(['partita_iva', 'codice_fiscale']),
        unnest([nullif(f.partita_iva, d.partita_iva), nullif(f.codice_fiscale, d.codice_fiscale)]) IS NOT NULL
    FROM fact_rows f JOIN dim_contractor d USING (ragione_sociale)
)
SELECT dimension, attribute, count(DISTINCT member) AS members,
    count(DISTINCT member) FILTER (overruled) AS disputed_members, count(*) FILTER (overruled) AS overruled_rows,
    coalesce(sum(importo) FILTER (overruled), 0)::DECIMAL(28, 2) AS overruled_importo
FROM attributes LEFT JOIN compared USING (attribute)
GROUP BY dimension, attribute
