-- uses: fact_rows, audit_collaborazione, audit_conferiti, manager_name_mapping, mart_constraint_check
-- uses: dim_act, dim_classification, dim_unit, dim_contractor, dim_manager, dim_start_date, dim_end_date
-- uses: amount_reconciliation
SELECT unnest(['integration', 'dwh']) AS layer, unnest(['it_fact_incarichi', 'fact_incarichi']) AS table_name,
    count(*) AS row_count, sum(importo)::DECIMAL(28, 2) AS importo
FROM fact_rows
UNION ALL SELECT 'integration', 'et_incarichi_collaborazione', count(*), NULL FROM audit_collaborazione
UNION ALL SELECT 'integration', 'et_incarichi_conferiti', count(*), NULL FROM audit_conferiti
UNION ALL SELECT 'integration', 'mt_mapping_responsabile', count(*), NULL FROM manager_name_mapping
UNION ALL SELECT 'integration', 'it_dim_atto', count(*), NULL FROM dim_act
UNION ALL SELECT 'integration', 'it_dim_classificazione_incarico', count(*), NULL FROM dim_classification
UNION ALL SELECT 'integration', 'it_dim_struttura', count(*), NULL FROM dim_unit
UNION ALL SELECT 'integration', 'it_dim_soggetto_incaricato', count(*), NULL FROM dim_contractor
UNION ALL SELECT 'integration', 'it_dim_responsabile', count(*), NULL FROM dim_manager
UNION ALL SELECT 'integration', 'it_dim_tempo_inizio', count(*), NULL FROM dim_start_date
UNION ALL SELECT 'integration', 'it_dim_tempo_fine', count(*), NULL FROM dim_end_date
UNION ALL SELECT 'dwh', 'check_importo', count(*), NULL FROM amount_reconciliation
UNION ALL SELECT 'dwh', 'dim_' || dimension, rows_checked, NULL FROM mart_constraint_check WHERE kind = 'primary_key'
