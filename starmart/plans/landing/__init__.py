"""Landing layer: load export files into typed tables and merge the change log into them."""

from starmart.plans.landing.changes import (
    assignment_history,
    landing_refresh_diff,
    landing_upsert,
)
from starmart.plans.landing.exports import (
    landing_load_collaborazione,
    landing_load_conferiti,
    landing_load_rejects,
)

__all__ = [
    "assignment_history",
    "landing_load_collaborazione",
    "landing_load_conferiti",
    "landing_load_rejects",
    "landing_refresh_diff",
    "landing_upsert",
]
