"""Detection of suspicious patterns that span multiple payments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.clock import MICROS_PER_SECOND
from riskloom.functions.totals import sum_amounts
from riskloom.operators.components import connected_components
from riskloom.operators.skew import (
    Ordering,
    is_in_groups,
    join_aggregate,
    find_skewed_groups,
)
from riskloom.sources.scratch import materialize


def find_top_amount_outliers(features: DataFrame, limit: int = 50) -> DataFrame:
    """Return the largest payments relative to their account's trailing 30-day average amount."""
    sort_cols = (F.round("amount_to_avg_ratio", 6).desc(), "id")
    outliers = features.orderBy(*sort_cols).limit(limit)
    return outliers.select(
        "id",
        F.row_number().over(Window.orderBy(*sort_cols)).alias("position"),
        "account_id",
        "event_time",
        "amount",
        "account_avg_amount_30d",
        "amount_to_avg_ratio",
    )


def find_velocity_bursts(
    payments: DataFrame,
    max_gap_seconds: int = 300,
    min_length: int = 3,
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Sessionize each account's payments into bursts with gaps of at most ``max_gap_seconds``.

    ``spread_like`` is a cheaper DataFrame to sample for skewed accounts, such as the raw input.
    """
    max_gap_micros = max_gap_seconds * MICROS_PER_SECOND

    def get_burst_start(start_col: str, end_col: str) -> Column:
        window = Window.partitionBy("account_id").orderBy(start_col)
        gap = F.unix_micros(start_col) - F.unix_micros(F.lag(end_col).over(window))
        return (
            F.max(F.when(gap.isNull() | (gap > max_gap_micros), F.col(start_col)))
            .over(window)
            .alias("started_at")
        )

    df = payments.select(
        "account_id", "event_time", "merchant_id", "amount", "is_fraud"
    )
    if skewed_accounts := find_skewed_groups(
        df if spread_like is None else spread_like, ["account_id"]
    ):
        # A time bucket no wider than the maximum gap falls within one burst, so window over buckets instead of rows.
        df = materialize(df)
        is_skewed = is_in_groups(["account_id"], skewed_accounts)
        event_micros = F.unix_micros("event_time")
        skewed = df.filter(is_skewed).withColumn(
            "stretch", event_micros - F.pmod(event_micros, F.lit(max_gap_micros + 1))
        )
        time_buckets = skewed.groupBy("account_id", "stretch").agg(
            F.min("event_time").alias("first"), F.max("event_time").alias("last")
        )
        burst_starts = time_buckets.select(
            "account_id", "stretch", get_burst_start("first", "last")
        )
        non_skewed = df.filter(~is_skewed).select(
            "*", get_burst_start("event_time", "event_time")
        )
        df = non_skewed.unionByName(
            join_aggregate(skewed, burst_starts, ["account_id", "stretch"]).drop(
                "stretch"
            )
        )
    else:
        df = df.select("*", get_burst_start("event_time", "event_time"))
    bursts = df.groupBy("account_id", "started_at").agg(
        F.max("event_time").alias("ended_at"),
        F.count("*").alias("transaction_count"),
        F.count_distinct("merchant_id").alias("merchant_count"),
        F.count_if("is_fraud").alias("fraud_count"),
        sum_amounts().alias("total_amount"),
    )
    return bursts.filter(F.col("transaction_count") >= min_length)


def find_suspected_duplicate_payments(
    payments: DataFrame, max_gap_seconds: int = 120
) -> DataFrame:
    """Find payments made shortly after another with the same account, merchant, currency and amount."""
    ordering = Ordering.of(
        payments,
        ["account_id", "merchant_id", "currency", "amount"],
        ["event_time", "id"],
    )
    with_previous = ordering.running(
        payments, previous={"previous": F.struct("id", "event_time", "device_id")}
    )
    return with_previous.select(
        F.col("id").alias("transaction_id"),
        F.col("previous.id").alias("previous_id"),
        "account_id",
        "amount",
        (F.unix_micros("event_time") - F.unix_micros("previous.event_time")).alias(
            "gap_micros"
        ),
        (F.col("device_id") == F.col("previous.device_id")).alias("same_device"),
    ).filter(F.col("gap_micros") <= max_gap_seconds * MICROS_PER_SECOND)


def find_shared_device_groups(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Group accounts into connected components by shared device, with each group's size and fraud account count."""
    account_ids = accounts.select(F.col("id").alias("account_id"))
    account_devices = materialize(
        transactions.groupBy("account_id", "device_id")
        .agg(F.bool_or("is_fraud").alias("has_fraud"))
        .join(account_ids, "account_id", "left_semi")
    )
    # Linking each account to the device's lowest account id yields the same components as linking all pairs.
    devices = account_devices.filter(F.col("device_id") != "")
    device_stats = devices.groupBy("device_id").agg(
        F.min("account_id").alias("first_user"), F.count("*").alias("users")
    )
    edges = join_aggregate(
        devices, device_stats.filter(F.col("users") > 1), "device_id", "inner"
    )
    components = connected_components(edges.select("account_id", "first_user")).toDF(
        "account_id", "group_id"
    )

    fraud_accounts = (
        account_devices.filter("has_fraud").select("account_id", "has_fraud").distinct()
    )
    account_groups = account_ids.join(components, "account_id", "left").withColumn(
        "group_id", F.coalesce("group_id", "account_id")
    )
    group_stats = (
        account_groups.join(fraud_accounts, "account_id", "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("group_size"),
            F.count_if("has_fraud").alias("fraud_account_count"),
        )
    )
    return join_aggregate(account_groups, group_stats, "group_id")
