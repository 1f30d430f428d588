"""Machine learning on assignments: code and amount prediction, segmentation, forecasting and theme clustering."""

from starmart.plans.learning.amounts import missing_amount_estimate
from starmart.plans.learning.classification import classification_prediction
from starmart.plans.learning.forecast import unit_awards_forecast
from starmart.plans.learning.segments import contractor_segments
from starmart.plans.learning.themes import subject_themes

__all__ = [
    "classification_prediction",
    "contractor_segments",
    "missing_amount_estimate",
    "subject_themes",
    "unit_awards_forecast",
]
