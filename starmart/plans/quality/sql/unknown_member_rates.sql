-- uses: fact_members
SELECT source_system, dimension, count(*) AS fact_rows, count(*) - count(member) AS unknown_rows,
    sum(if(member IS NULL, importo, 0))::DECIMAL(28, 2) AS unknown_importo
FROM fact_members
GROUP BY source_system, dimension
