-- uses: fact_rows, dim_act
SELECT numero_pg_atto, f.anno_pg_atto, count(*) AS fact_rows, sum(importo)::DECIMAL(28, 2) AS importo,
    f.anno_pg_atto IS NOT DISTINCT FROM any_value(d.anno_pg_atto) AS kept
FROM fact_rows f JOIN dim_act d USING (numero_pg_atto)
WHERE f.anno_pg_atto IS NOT NULL
GROUP BY numero_pg_atto, f.anno_pg_atto
QUALIFY count(*) OVER (PARTITION BY numero_pg_atto) > 1
