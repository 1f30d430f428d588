"""Contractor tax identifier validation and entity resolution."""

from starmart.plans.contractors.entities import (
    contractor_entities,
    contractor_golden_records,
)
from starmart.plans.contractors.identifiers import (
    contractor_conflict_pairs,
    contractor_variants,
    tax_identifier_check,
    tax_identifier_repairs,
)
from starmart.plans.contractors.titles import contractor_title_merges

__all__ = [
    "contractor_conflict_pairs",
    "contractor_entities",
    "contractor_golden_records",
    "contractor_title_merges",
    "contractor_variants",
    "tax_identifier_check",
    "tax_identifier_repairs",
]
