-- uses: cleansed_fact_rows, audit_collaborazione, audit_conferiti
SELECT source_system, error_code, coalesce(clean, '*** responsabile fittizio') AS nominativo_responsabile,
    count(*) AS fact_rows, sum(importo)::DECIMAL(28, 2) AS importo,
    count(DISTINCT f.nominativo_responsabile) AS spellings
FROM cleansed_fact_rows f
JOIN (
    SELECT true AS is_collaborazione, id AS id_incarico, error_code FROM audit_collaborazione
    UNION SELECT false, id, error_code FROM audit_conferiti
) USING (is_collaborazione, id_incarico)
GROUP BY 1, 2, 3
