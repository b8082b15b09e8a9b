"""Analyst-facing risk bands and explanations derived from probabilities and feature contributions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.feature_spec import FEATURE_NAMES, FEATURES
from riskloom.schemas import FACTORS

# Exclusive upper probability bound for each band; all remaining probabilities are critical.
BAND_LIMITS = {"low": 0.3, "medium": 0.7, "high": 0.9}


def risk_band(probability: Column) -> Column:
    """Map a probability to its risk band, independent of the alert threshold. Null and NaN map to null."""
    band_cases = (
        F.when(probability < limit, band) for band, limit in BAND_LIMITS.items()
    )
    return F.coalesce(*band_cases, F.when(is_finite(probability), "critical"))


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def has_valid_contributions(contributions: Column) -> Column:
    """Check whether the array contains exactly one finite value per feature."""
    is_valid = (F.size(contributions) == len(FEATURES)) & F.forall(
        contributions, is_finite
    )
    return F.coalesce(is_valid, F.lit(False))


def explanation_status(contributions: Column) -> Column:
    return F.when(has_valid_contributions(contributions), "available").otherwise(
        "unavailable"
    )


def contribution_direction(contribution: Column) -> Column:
    return F.when(contribution >= 0, "higher").otherwise("lower")


def rank_factors(contributions: Column, limit: int = len(FEATURES)) -> Column:
    """Return labelled factors by descending absolute contribution, breaking ties by model input order.

    The array is empty if the contributions are missing or invalid.
    """
    names = F.array(*map(F.lit, FEATURE_NAMES))
    labels = F.array(*(F.lit(feature.label) for feature in FEATURES))
    ranked = F.sort_array(
        F.transform(
            contributions,
            lambda value, index: F.struct(
                (-F.abs(value)).alias("rank"), index.alias("at"), value.alias("value")
            ),
        )
    )
    factors = F.transform(
        F.slice(ranked, 1, limit),
        lambda item: F.struct(
            F.get(names, item["at"]).alias("feature"),
            F.get(labels, item["at"]).alias("label"),
            contribution_direction(item["value"]).alias("direction"),
            item["value"].alias("contribution"),
        ),
    )
    return F.when(has_valid_contributions(contributions), factors).otherwise(
        F.array().cast(FACTORS)
    )


def top_factor_index(contributions: Column, decimals: int | None = None) -> Column:
    """Return the zero-based index of the largest absolute contribution, choosing the first on a tie."""
    magnitudes = F.transform(
        contributions,
        lambda value: (
            F.abs(value) if decimals is None else F.round(F.abs(value), decimals)
        ),
    )
    return (F.array_position(magnitudes, F.array_max(magnitudes)) - 1).cast("int")


def feature_name(index: Column) -> Column:
    return F.get(F.array(*map(F.lit, FEATURE_NAMES)), index)
