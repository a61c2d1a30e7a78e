"""Models trained on historical returns: reasons, credits, risks, trends, segments and outliers."""

from lotledger.models.credit_estimate import credit_estimate_model
from lotledger.models.forecast import return_credit_forecast
from lotledger.models.reasons import return_reason_model
from lotledger.models.segments import customer_return_segments
from lotledger.models.unusual_postings import unusual_credit_postings
from lotledger.models.variance_risk import variance_risk_model

__all__ = [
    "credit_estimate_model",
    "customer_return_segments",
    "return_credit_forecast",
    "return_reason_model",
    "unusual_credit_postings",
    "variance_risk_model",
]
