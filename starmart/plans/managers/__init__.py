"""Manager name cleansing, alias rules and per-manager assignment summaries."""

from starmart.plans.managers.aliases import (
    alias_chain_closure,
    alias_rule_usage,
    manager_alias_suggestions,
)
from starmart.plans.managers.cleansing import manager_name_mapping, manager_rule_modes
from starmart.plans.managers.matching import manager_match_model
from starmart.plans.managers.portfolio import manager_portfolio

__all__ = [
    "alias_chain_closure",
    "alias_rule_usage",
    "manager_alias_suggestions",
    "manager_match_model",
    "manager_name_mapping",
    "manager_portfolio",
    "manager_rule_modes",
]
