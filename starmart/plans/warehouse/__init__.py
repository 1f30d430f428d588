"""Warehouse jobs: audit, staging, dimension and fact loads, mart publishing and validation."""

from starmart.plans.warehouse.constraints import mart_constraint_check
from starmart.plans.warehouse.dimensions import (
    dim_act,
    dim_classification,
    dim_contractor,
    dim_end_date,
    dim_manager,
    dim_start_date,
    dim_unit,
)
from starmart.plans.warehouse.errors import audit_collaborazione, audit_conferiti
from starmart.plans.warehouse.export import (
    integration_query,
    mart_query,
    star_flat_export,
)
from starmart.plans.warehouse.from_exports import warehouse_from_exports
from starmart.plans.warehouse.incremental import (
    dim_contractor_upsert,
    mart_incremental_merge,
)
from starmart.plans.warehouse.integration import integration_layer_load
from starmart.plans.warehouse.refresh import (
    amount_reconciliation,
    mart_publish,
    warehouse_full_refresh,
    warehouse_resume,
)
from starmart.plans.warehouse.releases import mart_release_diff
from starmart.plans.warehouse.staging import stage_collaborazione, stage_conferiti
from starmart.plans.warehouse.uncast import warehouse_cast_amounts

__all__ = [
    "amount_reconciliation",
    "audit_collaborazione",
    "audit_conferiti",
    "dim_act",
    "dim_classification",
    "dim_contractor",
    "dim_contractor_upsert",
    "dim_end_date",
    "dim_manager",
    "dim_start_date",
    "dim_unit",
    "integration_layer_load",
    "integration_query",
    "mart_constraint_check",
    "mart_incremental_merge",
    "mart_publish",
    "mart_query",
    "mart_release_diff",
    "stage_collaborazione",
    "stage_conferiti",
    "star_flat_export",
    "warehouse_cast_amounts",
    "warehouse_from_exports",
    "warehouse_full_refresh",
    "warehouse_resume",
]
