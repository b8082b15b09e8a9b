"""Row-level feature expressions and feature bounds validation."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.feature_spec import FEATURE_NAMES, FEATURES, TIER_SCORES
from riskloom.functions.clock import utc_hour


def encode_cyclic_hour(
    timestamp: Column | str, *, with_minutes: bool = False
) -> dict[str, Column]:
    """Encode the UTC time of day as sine and cosine, rounded for consistent results across platforms."""
    angle = utc_hour(timestamp, with_minutes=with_minutes) * (2 * math.pi) / 24
    return {
        "hour_sin": _round_to_nine_decimals(F.sin(angle)),
        "hour_cos": _round_to_nine_decimals(F.cos(angle)),
    }


def _round_to_nine_decimals(value: Column) -> Column:
    # Avoid round(), which converts every value to a decimal string. Adding zero normalizes negative zero.
    return F.rint(value * 1e9) / 1e9 + 0.0


def amount_to_avg_ratio(amount: Column, avg_amount: Column) -> Column:
    return F.when(avg_amount > 0, amount.cast("double") / avg_amount).otherwise(1.0)


def country_mismatch(country: Column, home_country: Column) -> Column:
    return (country != home_country).cast("long")


def merchant_risk_score(risk_tier: Column) -> Column:
    """Map a risk tier to its score. An unknown tier maps to null, which fails the bounds check."""
    return F.coalesce(
        *(F.when(risk_tier == tier, score) for tier, score in TIER_SCORES.items())
    )


def feature_values() -> Column:
    """Return the eight feature columns as a struct of doubles, in model input order."""
    return F.struct(*(F.col(name).cast("double").alias(name) for name in FEATURE_NAMES))


def invalid_feature_names(features: Column) -> Column:
    """Return the names of features that are null, non-finite or out of bounds."""
    return F.array_compact(
        F.array(
            *(
                F.when(features[name].between(minimum, maximum), None).otherwise(name)
                for name, minimum, maximum, _ in FEATURES
            )
        )
    )


def is_within_bounds(features: Column) -> Column:
    return F.size(invalid_feature_names(features)) == 0
