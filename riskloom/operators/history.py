"""Trailing account totals for each payment, based only on event time and used for training.

Timestamps are floored to seconds, so payments in the same second are excluded from each other's
totals. The result is three exact totals: ``hour_count``, ``month_count`` and ``month_amount``.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.feature_spec import COUNT_WINDOW_SECONDS, MEAN_WINDOW_SECONDS
from riskloom.functions.totals import sum_columns
from riskloom.operators.skew import (
    SALT_COLUMN,
    is_in_groups,
    join_aggregate,
    find_skewed_groups,
    get_salt_columns,
)
from riskloom.sources.scratch import materialize

TRAILING_TOTAL_COLUMNS = ("hour_count", "month_count", "month_amount")

_MEASURE_COLUMNS = ("payments", "amount")
# An epoch second later than any timestamp, so it falls outside every payment's lookback window.
_FAR_FUTURE_SENTINEL = 2**62


def with_trailing_totals(
    payments: DataFrame, spread_like: DataFrame | None = None
) -> DataFrame:
    """Add the account's payment totals for the hour and the 30 days before each row.

    Non-skewed accounts use one window partition each. Skewed accounts are pre-aggregated to one
    row per second, and the totals are joined back to their payments.

    If ``payments`` is expensive to compute, pass a cheaper DataFrame with a similar account
    distribution as ``spread_like``. It is sampled for skew detection instead, so ``payments`` is
    computed only once.
    """
    skewed_accounts = find_skewed_groups(
        payments if spread_like is None else spread_like, ["account_id"]
    )
    if skewed_accounts and spread_like is not None:
        payments = materialize(payments)
    with_seconds = payments.withColumn("_second", F.unix_seconds("event_time"))
    total_columns = _build_trailing_total_columns(
        Window.partitionBy("account_id"), F.count("*")
    )
    if not skewed_accounts:
        return with_seconds.withColumns(total_columns).drop("_second")

    is_skewed = is_in_groups(["account_id"], skewed_accounts)
    skewed_payments = join_aggregate(
        with_seconds.filter(is_skewed),
        _compute_totals_per_second(with_seconds.filter(is_skewed)),
        ["account_id", "_second"],
    )
    return (
        with_seconds.filter(~is_skewed)
        .withColumns(total_columns)
        .unionByName(skewed_payments)
        .drop("_second")
    )


def with_partition_local_totals(
    payments: DataFrame, include_in_history: Column
) -> DataFrame:
    """Add the totals of ``with_trailing_totals`` where no shuffle is needed after a join on account.

    Accounts salted by ``salt_skewed_join`` get nulls. Rows that do not satisfy ``include_in_history``
    are kept but excluded from account history, and their own totals should be ignored.
    """
    with_seconds = payments.withColumn(
        "_second",
        F.when(include_in_history, F.unix_seconds("event_time")).otherwise(
            _FAR_FUTURE_SENTINEL
        ),
    )
    total_columns = _build_trailing_total_columns(
        Window.partitionBy("account_id", *get_salt_columns(payments)), F.count("*")
    )
    if get_salt_columns(payments):
        total_columns = {
            name: F.when(F.col(SALT_COLUMN) == 0, total)
            for name, total in total_columns.items()
        }
    return with_seconds.withColumns(total_columns).drop("_second")


def _build_trailing_total_columns(
    window: WindowSpec, count_expr: Column
) -> dict[str, Column]:
    def trailing_total(agg_expr: Column, window_seconds: int) -> Column:
        # Subtract two cumulative totals: Spark recomputes a sliding frame for every row, but updates
        # an expanding frame incrementally.
        def cumulative_total(seconds_ago: int) -> Column:
            frame = window.orderBy("_second").rangeBetween(
                Window.unboundedPreceding, -seconds_ago
            )
            return F.coalesce(agg_expr.over(frame), F.lit(0))

        return cumulative_total(1) - cumulative_total(window_seconds + 1)

    return {
        "hour_count": trailing_total(count_expr, COUNT_WINDOW_SECONDS),
        "month_count": trailing_total(count_expr, MEAN_WINDOW_SECONDS),
        "month_amount": trailing_total(F.sum("amount"), MEAN_WINDOW_SECONDS),
    }


def _compute_totals_per_second(payments: DataFrame) -> DataFrame:
    """Compute trailing totals per account and second, using 60 window partitions per account.

    Both lookback periods are whole hours, so each starts and ends in the same minute of the hour.
    A partition therefore needs per-second rows only for that minute. The rest of each hour is
    pre-aggregated into two rows, the minutes before and the minutes after, each of which falls
    entirely inside or outside a lookback period.
    """
    second, minute = F.col("_second"), F.col("minute")
    per_second_totals = (
        payments.groupBy("account_id", second)
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("amount"))
        .withColumn("minute", F.floor(F.pmod(second, F.lit(3600)) / 60))
    )
    hour = (second - F.pmod(second, F.lit(3600))).alias("hour")
    per_minute_totals = per_second_totals.groupBy("account_id", hour, minute).agg(
        *sum_columns(_MEASURE_COLUMNS)
    )

    # Fill each minute's running totals forward and backward, up to and including the nearest minute with payments.
    hour_window = Window.partitionBy("account_id", "hour").orderBy(minute)
    rest_of_hour_window = hour_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )

    def build_fill_range(
        frame: WindowSpec,
        offset_seconds: int,
        first_minute: Column,
        last_minute: Column,
    ) -> Column:
        totals = (F.sum(name).over(frame).alias(name) for name in _MEASURE_COLUMNS)
        return F.struct(
            *totals,
            (F.col("hour") + offset_seconds).alias("_second"),
            first_minute.alias("first"),
            last_minute.alias("last")
        )

    forward_fill = build_fill_range(
        hour_window, 0, minute + 1, F.lead(minute, default=59).over(hour_window)
    )
    backward_fill = build_fill_range(
        rest_of_hour_window,
        3599,
        F.lag(minute, default=0).over(hour_window),
        minute - 1,
    )
    other_minute_totals = (
        per_minute_totals.select(
            "account_id", F.array(forward_fill, backward_fill).alias("sides")
        )
        .select("account_id", F.inline("sides"))
        .filter("first <= last")
        .select(
            "account_id",
            second,
            *_MEASURE_COLUMNS,
            F.explode(F.sequence("first", "last")).alias("minute")
        )
    )
    return (
        per_second_totals.withColumn("is_own", F.lit(True))
        .unionByName(other_minute_totals, allowMissingColumns=True)
        .withColumns(
            _build_trailing_total_columns(
                Window.partitionBy(minute, "account_id"), F.sum("payments")
            )
        )
        .filter("is_own")
        .select("account_id", second, *TRAILING_TOTAL_COLUMNS)
    )
