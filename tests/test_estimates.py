"""Test that approximate monitoring metrics stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import functions as F

from riskloom.feature_spec import FEATURE_NAMES
from riskloom.operators.monitoring import (
    estimate_active_accounts,
    compute_feature_quantiles,
    compute_scoring_latency,
)
from riskloom.queries import reporting
from riskloom.sources.tables import read_table
from tests.builders import (
    timestamp_at,
    collect_by_key,
    payment,
    score,
    make_feature_snapshot,
    make_table,
)
from tests.comparison import collect_rows


def assert_near_rank(estimate: float, values: list[float], quantile: float) -> None:
    values = sorted(values)
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    tolerance = 0.001 * len(values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def test_feature_quantiles_are_within_rank_tolerance(spark, medium_tables):
    values = defaultdict(list)
    for row in collect_rows(read_table(spark, medium_tables, "fraud_scores")):
        for name, value in row["feature_values"].items():
            values[row["model_version_id"], name].append(value)
    profile = reporting.approx_feature_quantiles(spark, medium_tables).collect()
    assert len(profile) == 5 * len(values)
    for row in profile:
        observed = values[row.model_version_id, row.feature]
        finite = [
            value for value in observed if value is not None and math.isfinite(value)
        ]
        assert (row.value_count, row.skipped_count) == (
            len(finite),
            len(observed) - len(finite),
        )
        assert_near_rank(row.estimate, finite, row.percentile / 100)


def test_quantiles_merged_across_partitions_are_within_rank_tolerance(spark):
    count = 200_000
    permuted_id = (F.col("id") * 7919 % count + 1).cast("double")
    values = F.struct(*(permuted_id.alias(name) for name in FEATURE_NAMES))
    scores = spark.range(0, count, 1, 40).select(
        F.lit("m").alias("model_version_id"), values.alias("feature_values")
    )
    for row in compute_feature_quantiles(scores).collect():
        assert abs(row.estimate - count * row.percentile / 100) <= 0.001 * count + 1


def test_feature_without_finite_values_has_no_quantiles(spark):
    rows = [
        score(str(value), "t", feature_values=make_feature_snapshot(amount=value))
        for value in (None, math.nan, -math.inf)
    ]
    profile = compute_feature_quantiles(
        make_table(spark, "fraud_scores", rows)
    ).collect()
    assert {row.feature for row in profile} == set(FEATURE_NAMES) - {"amount"}


def test_active_counts_are_within_five_percent(spark, medium_tables):
    rows_by_day = defaultdict(list)
    for row in collect_rows(
        read_table(spark, medium_tables, "raw_transactions").dropna(subset="event_time")
    ):
        rows_by_day[row["event_time"].date()].append(row)
    estimates = collect_by_key(
        reporting.approx_active_accounts(spark, medium_tables), "event_date"
    )
    assert {day: row["row_count"] for day, row in estimates.items()} == {
        day: len(rows) for day, rows in rows_by_day.items()
    }
    for day, estimate in estimates.items():
        for window_days in (1, 30):
            rows = [
                row
                for other_day in rows_by_day
                if 0 <= (day - other_day).days < window_days
                for row in rows_by_day[other_day]
            ]
            for metric, column in [
                ("accounts", "account_id"),
                ("devices", "device_id"),
            ]:
                exact = len({row[column] for row in rows} - {None, ""})
                assert abs(estimate[f"{metric}_{window_days}d"] - exact) <= max(
                    2, 0.05 * exact
                )


def test_distinct_estimates_handle_high_cardinality_and_missing_ids(spark):
    df = spark.range(600_000).select(
        F.timestamp_seconds(F.col("id") % 2 * 86_400).alias("event_time"),
        F.when(F.col("id") % 2 == 0, "").alias("account_id"),
        (F.col("id") % 300_000).cast("string").alias("device_id"),
    )
    last_day = max(estimate_active_accounts(df).collect())
    assert (last_day.accounts_1d, last_day.accounts_30d) == (0, 0)
    assert math.isclose(last_day.devices_1d, 150_000, rel_tol=0.05)
    assert math.isclose(last_day.devices_30d, 300_000, rel_tol=0.05)
    duplicated_df = (
        df.union(df).repartition(1).sortWithinPartitions(F.desc("device_id"))
    )
    assert max(estimate_active_accounts(duplicated_df).collect())[2:] == last_day[2:]


def test_latency_counts_are_exact_and_percentiles_within_rank_tolerance(
    spark, medium_tables
):
    scores = collect_by_key(
        read_table(spark, medium_tables, "fraud_scores"), "transaction_id"
    )
    rows_by_day = defaultdict(list)
    for row in collect_rows(read_table(spark, medium_tables, "stored_transactions")):
        rows_by_day[row["ingested_at"].date()].append(row)
    report = collect_by_key(
        reporting.approx_scoring_latency(spark, medium_tables), "ingest_date"
    )
    assert report.keys() == rows_by_day.keys()
    for day, rows in rows_by_day.items():
        latencies = (
            scores[row["id"]]["scored_at"] - row["ingested_at"]
            for row in rows
            if row["id"] in scores
        )
        latency_micros = [
            max(0, latency // latency.resolution) for latency in latencies
        ]
        n_within_slo = sum(latency <= 2_000_000 for latency in latency_micros)
        n_within_slo += sum(
            row["id"] not in scores and row["failure_code"] is not None for row in rows
        )
        assert [*report[day].values()][1:5] == [
            len(rows),
            len(latency_micros),
            n_within_slo,
            100 * n_within_slo >= 99 * len(rows),
        ]
        if latency_micros:
            assert_near_rank(report[day]["p50_micros"], latency_micros, 0.5)
            assert_near_rank(report[day]["p99_micros"], latency_micros, 0.99)


def test_day_with_only_explicit_failures_meets_slo_with_null_percentiles(spark):
    payments = [
        payment("failed", failure_code="model_unavailable"),
        payment("clock skew", timestamp_at(days=1)),
    ]
    scores = make_table(spark, "fraud_scores", [score("s", "clock skew")])
    report = sorted(
        compute_scoring_latency(
            make_table(spark, "stored_transactions", payments), scores
        ).collect()
    )
    assert [row[1:] for row in report] == [
        (1, 0, 1, True, None, None),
        (1, 1, 1, True, 0, 0),
    ]
