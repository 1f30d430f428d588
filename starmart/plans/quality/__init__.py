"""Data quality: landing table profiles, data lost or merged in dimension builds, and suggested corrections."""

from starmart.plans.quality.landing_profile import (
    approx_key_profile,
    audit_scorecard,
    column_dependency_scan,
    frequent_natural_keys,
    landing_column_profile,
    landing_id_violations,
    natural_key_profile,
)
from starmart.plans.quality.members import (
    act_year_collisions,
    orphan_classification_codes,
    source_overlap,
    unknown_member_rates,
)
from starmart.plans.quality.repairs import missing_manager_suggestions, unit_name_merges
from starmart.plans.quality.survivorship import survivorship_losses

__all__ = [
    "act_year_collisions",
    "approx_key_profile",
    "audit_scorecard",
    "column_dependency_scan",
    "frequent_natural_keys",
    "landing_column_profile",
    "landing_id_violations",
    "missing_manager_suggestions",
    "natural_key_profile",
    "orphan_classification_codes",
    "source_overlap",
    "survivorship_losses",
    "unit_name_merges",
    "unknown_member_rates",
]
