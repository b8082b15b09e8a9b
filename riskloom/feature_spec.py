"""The versioned list of model inputs, shared by training, scoring and explanations."""

from typing import NamedTuple


class Feature(NamedTuple):
    name: str
    minimum: float
    maximum: float
    label: str


FEATURE_VERSION = "1.0.0"

# Names, inclusive bounds and analyst-facing labels, in model input order.
FEATURES = (
    Feature("amount", 0, 10_000_000, "Transaction amount"),
    Feature("hour_sin", -1, 1, "Time of day (sine)"),
    Feature("hour_cos", -1, 1, "Time of day (cosine)"),
    Feature("account_tx_count_1h", 0, 100_000, "Recent transaction frequency"),
    Feature("account_avg_amount_30d", 0, 10_000_000, "Typical account amount"),
    Feature("amount_to_avg_ratio", 0, 100_000, "Amount compared with account average"),
    Feature("country_mismatch", 0, 1, "Country differs from account home"),
    Feature("merchant_risk_score", 0, 1, "Merchant risk tier"),
)
FEATURE_NAMES = tuple(feature.name for feature in FEATURES)

# The value of merchant_risk_score for each merchant risk tier.
TIER_SCORES = {"low": 0.1, "medium": 0.5, "high": 0.9}

# Lookback windows for the two account history features, in seconds.
COUNT_WINDOW_SECONDS = 3_600
MEAN_WINDOW_SECONDS = 30 * 86_400
