"""Model and scoring service monitoring: feature importance, detection metrics and latency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.feature_spec import FEATURE_NAMES
from riskloom.functions.clock import MICROS_PER_SECOND, utc_date
from riskloom.functions.risk import (
    feature_name,
    has_valid_contributions,
    is_finite,
    top_factor_index,
)
from riskloom.functions.totals import sum_amounts
from riskloom.operators.evaluation import (
    accumulate_steps,
    has_both_labels,
    score_steps,
    step_area,
)
from riskloom.operators.reviews import get_latest_outcomes
from riskloom.sources.scratch import materialize

# Latency SLO: this percentage of payments should get a response within this many seconds.
LATENCY_SLO_PERCENT = 99
LATENCY_SLO_SECONDS = 2
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 4_000
# HyperLogLog sketches with 2**14 registers have a standard error below 1%.
SKETCH_BITS = 14
_BYTES_PER_SKETCH = 2**30
_SKETCH_MERGE_PARTITIONS = 256


def analyst_label() -> Column:
    """Map ``outcome`` to a boolean fraud label, or null if the outcome is not final."""
    return F.when(F.col("outcome") == "confirmed_fraud", True).when(
        F.col("outcome") == "legitimate", False
    )


def get_alert_labels(alerts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return each alert's score ``id`` with the ``analyst_label`` from its latest decision."""
    alert_keys = alerts.selectExpr("id AS alert_id", "fraud_score_id AS id")
    alert_outcomes = alert_keys.join(get_latest_outcomes(decisions), "alert_id", "left")
    return alert_outcomes.select("id", analyst_label().alias("analyst_label"))


def compute_analyst_label_metrics(
    alerts: DataFrame, scores: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Compute precision and PR AUC per model from analyst labels. Unlabeled alerts only affect the counts."""
    group_cols = ["model_version_id"]
    labeled = (
        get_alert_labels(alerts, decisions)
        .withColumnRenamed("analyst_label", "is_fraud")
        .join(scores, "id")
    )
    steps = accumulate_steps(
        materialize(score_steps(labeled, group_cols, F.count("*").alias("alerts"))),
        group_cols,
    )
    alert_count = F.sum("alerts")
    fraud_count = F.sum("frauds")
    legitimate_count = F.sum("others")
    return steps.groupBy(*group_cols).agg(
        alert_count.alias("alert_count"),
        fraud_count.alias("confirmed_fraud"),
        legitimate_count.alias("legitimate"),
        (alert_count - fraud_count - legitimate_count).alias("unlabeled"),
        F.try_divide(fraud_count, fraud_count + legitimate_count).alias("precision"),
        F.when(has_both_labels(), step_area()).alias("pr_auc"),
    )


def compute_feature_importance(scores: DataFrame) -> DataFrame:
    """Compute the mean absolute contribution and top-factor counts per model and feature."""
    contributions = F.col("contributions")
    is_top_factor = F.col("position") == F.col("top")
    feature_stats = (
        scores.filter(has_valid_contributions(contributions))
        .withColumns(
            {
                "top": top_factor_index(contributions),
                "alerted": F.col("probability") >= F.col("threshold"),
            }
        )
        .select(
            "model_version_id",
            "top",
            "alerted",
            F.posexplode(contributions).alias("position", "value"),
        )
        .groupBy("model_version_id", "position")
        .agg(
            F.count("*").alias("score_count"),
            F.avg(F.abs("value")).alias("mean_abs_contribution"),
            F.count_if(F.col("value") >= 0).alias("higher_count"),
            F.count_if(is_top_factor).alias("top_count"),
            F.count_if(is_top_factor & F.col("alerted")).alias("alert_top_count"),
        )
    )
    return feature_stats.withColumn(
        "position", feature_name(F.col("position"))
    ).withColumnRenamed("position", "feature")


def compute_risk_band_shift(shadow_scores: DataFrame) -> DataFrame:
    """Count risk band transitions and alert changes between the active model and each candidate."""
    active_alerted = F.col("active.alerted")
    candidate_alerted = F.col("candidate.alerted")
    return shadow_scores.groupBy(
        F.col("candidate.model_version").alias("candidate_version"),
        F.col("active.risk_band").alias("active_band"),
        F.col("candidate.risk_band").alias("candidate_band"),
    ).agg(
        F.count("*").alias("score_count"),
        F.count_if(active_alerted & candidate_alerted).alias("alerts_kept"),
        F.count_if(~active_alerted & candidate_alerted).alias("alerts_added"),
        F.count_if(active_alerted & ~candidate_alerted).alias("alerts_dropped"),
    )


def compute_detection_rates(scored_features: DataFrame) -> DataFrame:
    """Compute the alert rate and alerted amount per scenario and fraud label."""
    return scored_features.groupBy("scenario", "is_fraud").agg(
        F.count("*").alias("transaction_count"),
        F.count_if("alerted").alias("alerted_count"),
        (F.count_if("alerted") / F.count("*")).alias("alert_rate"),
        sum_amounts("exact_amount").alias("total_amount"),
        sum_amounts("exact_amount", where=F.col("alerted")).alias("alerted_amount"),
    )


def _coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Coalesce to about 1 GiB per task, since every task sends a percentile sketch per group to one reducer."""
    input_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_partitions = max(
        input_bytes // _BYTES_PER_SKETCH,
        4 * df.sparkSession.sparkContext.defaultParallelism,
    )
    # Spark treats a table of unknown size as very large, so its partitioning is left unchanged.
    return df.coalesce(min(num_partitions, 2**31 - 1))


def compute_feature_quantiles(
    scores: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate percentiles of each served feature's finite values, per model."""

    def profile_feature(name: str) -> Column:
        value = F.col("feature_values")[name]
        finite_value = F.when(is_finite(value), value)
        return F.struct(
            F.count(finite_value).alias("value_count"),
            (F.count("*") - F.count(finite_value)).alias("skipped_count"),
            F.percentile_approx(
                finite_value, [p / 100 for p in percentiles], PERCENTILE_ACCURACY
            ).alias("estimates"),
        ).alias(name)

    estimates = F.map_from_arrays(F.lit(list(percentiles)), "profile.estimates")
    return (
        _coalesce_for_sketches(scores)
        .groupBy("model_version_id")
        .agg(*map(profile_feature, FEATURE_NAMES))
        .unpivot("model_version_id", None, "feature", "profile")
        .select("*", F.explode(estimates).alias("percentile", "estimate"))
        .select(
            "model_version_id",
            "feature",
            "percentile",
            "profile.value_count",
            "profile.skipped_count",
            "estimate",
        )
    )


def estimate_active_accounts(transactions: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct accounts and devices per UTC date and over a trailing window of ``days`` days.

    Payments are scanned once into daily HyperLogLog sketches, which are merged for the trailing counts.
    """
    id_cols = {"accounts": "account_id", "devices": "device_id"}
    sketches = (
        F.hll_sketch_agg(F.nullif(F.col(c), F.lit("")), SKETCH_BITS).alias(n)
        for n, c in id_cols.items()
    )
    daily_sketches = (
        transactions.filter(F.isnotnull("event_time"))
        # Merge each day's partial sketches in two stages so that no single reducer receives them all.
        .withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_PARTITIONS)
        .groupBy(utc_date("event_time").alias("day"), "merger")
        .agg(F.count("*").alias("rows"), *sketches)
        .groupBy("day")
        .agg(
            F.sum("rows").alias("rows"),
            *(F.hll_union_agg(name, True).alias(name) for name in id_cols),
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    )
    is_same_day = F.col("age") == 0

    def estimate_distinct(sketch: Column) -> Column:
        # An unmerged sketch's estimate depends on input order; a self-union makes it order-independent.
        merged = F.hll_union_agg(sketch, True)
        return F.hll_sketch_estimate(F.hll_union(merged, merged))

    trailing_counts = daily_sketches.groupBy(
        F.date_add("day", "age").alias("event_date")
    ).agg(
        F.sum(F.when(is_same_day, F.col("rows"))).alias("row_count"),
        *(
            estimate_distinct(F.when(is_same_day, F.col(name))).alias(f"{name}_1d")
            for name in id_cols
        ),
        *(estimate_distinct(F.col(name)).alias(f"{name}_{days}d") for name in id_cols),
    )
    return trailing_counts.filter(F.isnotnull("row_count"))


def compute_scoring_latency(transactions: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute latency SLO compliance and approximate latency percentiles per ingestion date."""
    joined = transactions.join(
        scores.select(F.col("transaction_id").alias("id"), "scored_at"), "id", "left"
    )
    elapsed = F.unix_micros("scored_at") - F.unix_micros("ingested_at")
    latency = F.when(elapsed < 0, 0).otherwise(elapsed)
    answered_count = F.count_if(
        F.coalesce(
            latency <= LATENCY_SLO_SECONDS * MICROS_PER_SECOND,
            F.isnotnull("failure_code"),
        )
    )
    percentiles = F.percentile_approx(latency, [0.5, 0.99], PERCENTILE_ACCURACY)
    return joined.groupBy(utc_date("ingested_at").alias("ingest_date")).agg(
        F.count("*").alias("transaction_count"),
        F.count("scored_at").alias("scored_count"),
        answered_count.alias("answered_count"),
        (answered_count * 100 >= F.count("*") * LATENCY_SLO_PERCENT).alias("goal_met"),
        percentiles[0].alias("p50_micros"),
        percentiles[1].alias("p99_micros"),
    )
