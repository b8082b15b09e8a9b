"""Compute the eight model features for training (historical payments) and serving (new payments).

The definitions differ intentionally. Training uses whole hours, second-precision timestamps and
all of an account's rows. Serving uses hours with minutes, microsecond-precision timestamps and
only the rows that had already arrived.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.feature_spec import FEATURE_VERSION, MEAN_WINDOW_SECONDS
from riskloom.functions.clock import SECONDS_PER_DAY, utc_date
from riskloom.functions.features import (
    amount_to_avg_ratio,
    country_mismatch,
    encode_cyclic_hour,
    merchant_risk_score,
)
from riskloom.functions.totals import share
from riskloom.operators.arrival_history import known_totals
from riskloom.operators.history import TRAILING_TOTAL_COLUMNS, with_trailing_totals
from riskloom.operators.quality import filter_valid_transactions
from riskloom.operators.skew import join_aggregate
from riskloom.schemas import FEATURE_ROW

LOOKBACK_DAYS = MEAN_WINDOW_SECONDS // SECONDS_PER_DAY
DESCRIPTIVE_COLUMNS = (
    "merchant_id",
    "currency",
    "channel",
    "region",
    "device_id",
    "ip_hash",
)
PARITY_TOLERANCE = 1e-6


def history_features() -> dict[str, Column]:
    """Return the three account history features, derived from ``amount`` and the trailing totals."""
    avg_amount = share(F.col("month_amount").cast("double"), F.col("month_count"))
    return {
        "account_tx_count_1h": F.col("hour_count"),
        "account_avg_amount_30d": avg_amount,
        "amount_to_avg_ratio": amount_to_avg_ratio(F.col("amount"), avg_amount),
    }


def _with_features(payments: DataFrame, *, with_minutes: bool) -> DataFrame:
    return payments.withColumns(
        {
            "exact_amount": F.col("amount"),
            "amount": F.col("amount").cast("double"),
            **encode_cyclic_hour("event_time", with_minutes=with_minutes),
            **history_features(),
            "country_mismatch": country_mismatch(
                F.col("country"), F.col("home_country")
            ),
            "merchant_risk_score": merchant_risk_score(F.col("risk_tier")),
        }
    ).drop(*TRAILING_TOTAL_COLUMNS)


def build_features(
    valid_payments: DataFrame, spread_like: DataFrame | None = None
) -> DataFrame:
    """Build training features for valid payments enriched with ``home_country`` and ``risk_tier``.

    ``amount`` is cast to double for use as a feature; the source value is kept as ``exact_amount``.
    No shuffle is needed if the input already has the trailing total columns.
    """
    with_totals = (
        valid_payments
        if set(TRAILING_TOTAL_COLUMNS) <= set(valid_payments.columns)
        else with_trailing_totals(valid_payments, spread_like)
    )
    features = _with_features(with_totals, with_minutes=False).withColumns(
        {
            "feature_version": F.lit(FEATURE_VERSION),
            "event_date": utc_date("event_time"),
        }
    )
    return features.select(
        *(name for name in FEATURE_ROW.names if name in features.columns)
    )


def build_features_from_raw(
    transactions: DataFrame, accounts: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Validate raw transactions and build training features, dropping columns that no model needs.

    Rejected rows are excluded from account history.
    """
    valid_payments = filter_valid_transactions(transactions, accounts, merchants).drop(
        *DESCRIPTIVE_COLUMNS
    )
    return build_features(valid_payments, spread_like=transactions)


def filter_relevant_history(history: DataFrame, payments: DataFrame) -> DataFrame:
    """Filter each account's history to the time range that spans the lookback windows of its payments."""
    event_time = F.col("event_time")
    lookback_bounds = (
        F.timestamp_seconds(
            F.unix_seconds(F.min(event_time)) - MEAN_WINDOW_SECONDS
        ).alias("_from"),
        F.max(event_time).alias("_until"),
    )
    # The global bounds are pushed down to the scan; the per-account bounds need a join.
    earliest, latest = (payments.agg(bound).scalar() for bound in lookback_bounds)
    recent_history = history.filter(event_time.between(earliest, latest))
    joined = join_aggregate(
        recent_history,
        payments.groupBy("account_id").agg(*lookback_bounds),
        "account_id",
        "inner",
    )
    return joined.filter(event_time.between(F.col("_from"), F.col("_until"))).select(
        *history.columns
    )


def lookup_history(
    new_payments: DataFrame, history: DataFrame, arrival_order: Sequence[str]
) -> DataFrame:
    """Add trailing totals to new payments, using all of ``history`` and earlier arrivals in the batch."""
    columns = ("id", "account_id", "event_time", "amount")
    history_rows = filter_relevant_history(
        history.select(*columns), new_payments
    ).withColumn("wanted", F.lit(False))
    new_rows = new_payments.select(
        *columns,
        F.lit(True).alias("wanted"),
        F.struct(*arrival_order).alias("_arrival")
    )
    totals = known_totals(
        history_rows.unionByName(new_rows, allowMissingColumns=True),
        ["wanted", "_arrival", "id"],
    )
    return new_payments.join(totals, "id")


def build_incremental_features(
    new_payments: DataFrame, history: DataFrame, arrival_order: Sequence[str]
) -> DataFrame:
    """Build serving features for new payments enriched with ``home_country`` and ``risk_tier``."""
    return _with_features(
        lookup_history(new_payments, history, arrival_order), with_minutes=True
    )


def build_point_in_time_features(
    target_payments: DataFrame, stored_payments: DataFrame
) -> DataFrame:
    """Rebuild serving features for a subset of the stored payments, as of their ingestion time."""
    target_flags = target_payments.select("id", F.lit(True).alias("wanted"))
    history = filter_relevant_history(
        stored_payments.select(
            "id", "account_id", "event_time", "amount", "ingested_at"
        ),
        target_payments,
    )
    totals = known_totals(
        history.join(target_flags, "id", "left"), ["ingested_at", "id"]
    )
    return _with_features(target_payments.join(totals, "id"), with_minutes=True)


def check_feature_parity(stored_payments: DataFrame) -> DataFrame:
    """Measure training-serving skew per feature: the mismatch count and the max and mean absolute difference."""
    payments = stored_payments.select("id", "account_id", "event_time", "amount")
    serving_totals = known_totals(
        stored_payments.withColumn("wanted", F.lit(True)), ["ingested_at", "id"]
    )
    training_features = encode_cyclic_hour("event_time") | history_features()
    serving_features = (
        encode_cyclic_hour("event_time", with_minutes=True) | history_features()
    )
    joined = (
        with_trailing_totals(payments)
        .withColumns(training_features)
        .drop(*TRAILING_TOTAL_COLUMNS)
        .join(serving_totals, "id")
    )

    def build_parity_stats(name: str) -> Column:
        difference = F.abs(F.col(name) - serving_features[name]).cast("double")
        return F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("row_count"),
            F.count_if(difference > PARITY_TOLERANCE).alias("mismatch_count"),
            F.max(difference).alias("max_difference"),
            F.avg(difference).alias("mean_difference"),
        )

    return joined.agg(
        F.array(*map(build_parity_stats, serving_features)).alias("features")
    ).select(F.inline("features"))
