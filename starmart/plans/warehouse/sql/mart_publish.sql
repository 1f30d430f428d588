-- uses: fact_members
SELECT dimension, member, count(*) AS fact_rows, sum(importo)::DECIMAL(28, 2) AS importo
FROM fact_members
GROUP BY dimension, member
