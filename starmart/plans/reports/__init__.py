"""Reports on spend and awards. They read only the landing columns they need, not a loaded warehouse."""

from starmart.plans.reports.anomalies import (
    amount_outliers,
    cross_source_double_entries,
    declared_duration_check,
)
from starmart.plans.reports.awards import (
    award_network_rank,
    repeat_awards_trailing_year,
    top_contractors_per_unit,
    unit_contractor_concentration,
)
from starmart.plans.reports.estimates import (
    approx_amount_quantiles,
    approx_contractor_reach,
)
from starmart.plans.reports.periods import (
    contractor_engagement_periods,
    monthly_accrued_spend,
    unit_active_assignments,
)
from starmart.plans.reports.spend import (
    act_spend_summary,
    spend_by_classification,
    spend_by_unit_and_source,
    spend_calendar_rollup,
    unit_spend_year_over_year,
)

__all__ = [
    "act_spend_summary",
    "amount_outliers",
    "approx_amount_quantiles",
    "approx_contractor_reach",
    "award_network_rank",
    "contractor_engagement_periods",
    "cross_source_double_entries",
    "declared_duration_check",
    "monthly_accrued_spend",
    "repeat_awards_trailing_year",
    "spend_by_classification",
    "spend_by_unit_and_source",
    "spend_calendar_rollup",
    "top_contractors_per_unit",
    "unit_active_assignments",
    "unit_contractor_concentration",
    "unit_spend_year_over_year",
]
