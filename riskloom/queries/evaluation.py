"""Model evaluation queries: ranking and alerting metrics against known labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.clock import utc_week_start
from riskloom.functions.features import feature_values
from riskloom.models import stopping
from riskloom.models.registry import Model, load_active_model, report_by_model
from riskloom.models.scoring import predict_probabilities_by_version
from riskloom.operators import evaluation, monitoring
from riskloom.operators.features import build_features_from_raw
from riskloom.operators.splits import with_split
from riskloom.queries.features import SPLIT_FEATURES_SQL
from riskloom.queries.reviews import LATEST_DECISIONS_SQL
from riskloom.queries.scoring import (
    HISTORY_PREDICTIONS_SQL,
    SNAPSHOT_INPUTS_SQL,
    STAGED_MARGINS_SQL,
)
from riskloom.sources.tables import read_history, read_table, read_tables


def _read_labelled_scores(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.labelled_scores(
        *read_tables(spark, folder, "fraud_scores", "stored_transactions")
    )


LABELLED_SCORES_SQL = """
SELECT s.id, model_version_id, probability, is_fraud, channel, country
FROM fraud_scores s JOIN stored_transactions t ON t.id = transaction_id WHERE is_fraud IS NOT NULL
"""
# Average precision per group (mean precision over its fraud rows). Expects a table ranked(grp, score, is_fraud).
PR_AUC_SQL = """
SELECT grp, count(*) AS score_count, count(*) FILTER (is_fraud) AS fraud_count,
    if(count(DISTINCT is_fraud) = 2, avg(hit_rate) FILTER (is_fraud), NULL) AS pr_auc
FROM (
    SELECT *, avg(is_fraud::int) OVER (PARTITION BY grp ORDER BY score DESC) AS hit_rate
    FROM ranked WHERE is_fraud IS NOT NULL
) GROUP BY grp
"""


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full precision-recall curve of the labelled stored scores."""
    return evaluation.pr_curve(_read_labelled_scores(spark, folder))


PR_CURVE_SQL = f"""
WITH points AS (
    SELECT DISTINCT probability AS threshold, count(*) FILTER (is_fraud) OVER above AS true_positive,
        count(*) OVER above AS alert_volume, count(*) FILTER (is_fraud) OVER () AS frauds
    FROM ({LABELLED_SCORES_SQL}) WINDOW above AS (ORDER BY probability DESC)
)
SELECT threshold, true_positive, alert_volume - true_positive AS false_positive, alert_volume,
    true_positive / alert_volume AS precision, true_positive / greatest(frauds, 1) AS recall
FROM points
"""


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact area under the precision-recall curve, per model and overall."""
    return evaluation.average_precision_by_model(_read_labelled_scores(spark, folder))


AVERAGE_PRECISION_SQL = f"""
WITH ranked AS (
    SELECT unnest([['model', model_version_id], ['all', 'all']]) AS grp, probability AS score, is_fraud
    FROM ({LABELLED_SCORES_SQL})
)
SELECT grp[1] AS scope, grp[2] AS model_version_id,
    coalesce(score_count, 0) AS score_count, coalesce(fraud_count, 0) AS fraud_count, pr_auc
FROM ({PR_AUC_SQL}) FULL JOIN (SELECT ['all', 'all'] AS grp) USING (grp)
"""


def approx_average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute average precision per channel and country.

    Stored probabilities have seven decimal places, so counts per probability already form a bounded-size
    aggregate that can be merged across tasks. The aggregation is lossless, so the estimate is exact.
    """
    segment_metrics = evaluation.average_precision(
        _read_labelled_scores(spark, folder), ["channel", "country"]
    )
    return segment_metrics.withColumnRenamed("pr_auc", "pr_auc_estimate")


SEGMENT_PRECISION_SQL = f"""
WITH ranked AS (SELECT [channel, country] AS grp, probability AS score, is_fraud FROM ({LABELLED_SCORES_SQL}))
SELECT grp[1] AS channel, grp[2] AS country, score_count, fraud_count, pr_auc AS pr_auc_estimate
FROM ({PR_AUC_SQL})
"""


def select_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Select the thresholds that maximize recall at a minimum precision of 50, 70 and 90 percent."""
    return evaluation.select_thresholds(
        _read_labelled_scores(spark, folder), (50, 70, 90)
    )


CHOSEN_THRESHOLDS_SQL = f"""
WITH chosen AS (
    SELECT floor_percent, min(threshold) FILTER (100 * true_positive >= floor_percent * alert_volume) AS lowest
    FROM ({PR_CURVE_SQL}), unnest([50, 70, 90]) floors(floor_percent) GROUP BY ALL
)
SELECT floor_percent, coalesce(lowest, 0.5) AS threshold, lowest IS NOT NULL AS floor_met,
    count(*) FILTER (flagged) AS alert_volume, coalesce(avg(is_fraud::int) FILTER (flagged), 0) AS precision,
    avg(flagged::int) FILTER (is_fraud) AS recall
FROM (SELECT *, probability >= coalesce(lowest, 0.5) AS flagged FROM chosen, ({LABELLED_SCORES_SQL}))
GROUP BY floor_percent, lowest HAVING count(DISTINCT is_fraud) = 2
"""


def confusion_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's weekly confusion matrix counts and rates at its serving threshold."""
    scored = evaluation.scores_with_payments(
        *read_tables(spark, folder, "fraud_scores", "stored_transactions")
    )
    weekly_scores = scored.withColumn("week_start", utc_week_start("event_time"))
    return evaluation.confusion_metrics(
        weekly_scores, ["model_version_id", "week_start"]
    )


# Confusion matrix counts and rates per group. Expects a table ranked(grp, score, is_fraud, flagged).
CONFUSION_SQL = f"""
SELECT grp, count(*) - count(is_fraud) AS unlabeled_count, count(DISTINCT is_fraud) = 2 AS evaluable,
    count(*) FILTER (flagged AND is_fraud) AS true_positive,
    count(*) FILTER (flagged AND NOT is_fraud) AS false_positive,
    count(*) FILTER (NOT flagged AND NOT is_fraud) AS true_negative,
    count(*) FILTER (NOT flagged AND is_fraud) AS false_negative,
    true_positive + false_positive AS alert_volume,
    if(evaluable, true_positive / greatest(alert_volume, 1), NULL) AS precision,
    if(evaluable, true_positive / (true_positive + false_negative), NULL) AS recall, max(pr_auc) AS pr_auc
FROM ranked LEFT JOIN ({PR_AUC_SQL}) USING (grp) GROUP BY grp
"""
WEEKLY_CONFUSION_SQL = f"""
WITH ranked AS (
    SELECT struct_pack(model_version_id, week_start := date_trunc('week', timezone('UTC', event_time))::date) AS grp,
        probability AS score, is_fraud, probability >= threshold AS flagged
    FROM fraud_scores JOIN stored_transactions t ON t.id = transaction_id
)
SELECT unnest(grp), * EXCLUDE (grp) FROM ({CONFUSION_SQL})
"""


def holdout_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate all usable models on the same test split, each at a threshold selected on the validation split."""
    features = build_features_from_raw(*read_history(spark, folder)).withColumn(
        "feature_values", feature_values()
    )
    split_features = with_split(
        features.select("id", "event_time", "is_fraud", "feature_values")
    )
    holdout = split_features.filter(F.col("split") != "train")

    def compare_models(models: list[Model]) -> DataFrame:
        ensembles = {model.version: model.ensemble for model in models}
        return evaluation.holdout_report(
            predict_probabilities_by_version(holdout, ensembles), ensembles
        )

    return report_by_model(read_table(spark, folder, "model_versions"), compare_models)


HOLDOUT_COMPARISON_SQL = f"""
WITH scored AS (
    SELECT model_version AS grp, p AS score, is_fraud, split,
        avg(is_fraud::int) OVER (PARTITION BY model_version, split ORDER BY p DESC) AS hit_rate
    FROM ({HISTORY_PREDICTIONS_SQL}) JOIN ({SPLIT_FEATURES_SQL}) USING (id)
), chosen AS (
    SELECT grp, coalesce(min(score) FILTER (split = 'validation' AND hit_rate >= 0.7), 0.5) AS threshold
    FROM scored WHERE split <> 'train' GROUP BY grp HAVING count(DISTINCT (split, is_fraud)) = 4
), ranked AS (
    SELECT grp, score, is_fraud, score >= threshold AS flagged FROM scored JOIN chosen USING (grp) WHERE split = 'test'
)
SELECT grp AS version, * EXCLUDE (grp, unlabeled_count, evaluable)
FROM (SELECT DISTINCT grp FROM scored) LEFT JOIN chosen USING (grp) LEFT JOIN ({CONFUSION_SQL}) USING (grp)
"""


def early_stopping_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the active model's average precision by tree count and mark the count early stopping would select."""
    model = load_active_model(read_table(spark, folder, "model_versions"))
    return stopping.early_stopping_curve(
        _read_labelled_scores(spark, folder), model and model.ensemble
    )


EARLY_STOPPING_CURVE_SQL = f"""
WITH RECURSIVE inputs AS ({SNAPSHOT_INPUTS_SQL}), ranked AS (
    SELECT tree AS grp, margin AS score, is_fraud FROM ({STAGED_MARGINS_SQL}) JOIN ({LABELLED_SCORES_SQL}) USING (id)
    WHERE version = (SELECT max(version) FROM model_versions WHERE status = 'active')
), areas AS MATERIALIZED (
    SELECT grp::int AS tree_count, pr_auc FROM ({PR_AUC_SQL}) WHERE pr_auc IS NOT NULL
), trail AS (
    SELECT *, 1 AS best_so_far, pr_auc AS best_area FROM areas WHERE tree_count = 1
    UNION ALL
    SELECT a.*, if(a.pr_auc > best_area + 1e-12, a.tree_count, best_so_far),
        if(a.pr_auc > best_area + 1e-12, a.pr_auc, best_area)
    FROM trail t JOIN areas a ON a.tree_count = t.tree_count + 1 WHERE t.tree_count < best_so_far + 20
)
SELECT tree_count, pr_auc, best_so_far, tree_count = max(best_so_far) OVER () AS selected FROM trail
"""


def analyst_label_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each model's alerts against analysts' final review decisions."""
    return monitoring.compute_analyst_label_metrics(
        *read_tables(spark, folder, "alerts", "fraud_scores", "review_decisions")
    )


ANALYST_METRICS_SQL = f"""
WITH ranked AS (
    SELECT model_version_id AS grp, probability AS score,
        CASE outcome WHEN 'confirmed_fraud' THEN true WHEN 'legitimate' THEN false END AS is_fraud
    FROM alerts a JOIN fraud_scores s ON s.id = fraud_score_id LEFT JOIN ({LATEST_DECISIONS_SQL}) ON alert_id = a.id
)
SELECT grp AS model_version_id, count(*) AS alert_count, count(*) FILTER (is_fraud) AS confirmed_fraud,
    count(*) FILTER (NOT is_fraud) AS legitimate, count(*) - count(is_fraud) AS unlabeled,
    avg(is_fraud::int) AS precision, max(pr_auc) AS pr_auc
FROM ranked LEFT JOIN ({PR_AUC_SQL}) USING (grp) GROUP BY grp
"""


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed fraud rates."""
    return evaluation.calibration(
        _read_labelled_scores(spark, folder), ["model_version_id"]
    )


CALIBRATION_SQL = f"""
SELECT model_version_id, greatest(0, least(9, floor(probability * 10)))::int AS bin, count(*) AS score_count,
    count(*) FILTER (is_fraud) AS fraud_count, avg(probability) AS mean_probability, avg(is_fraud::int) AS fraud_rate,
    avg((probability::double - is_fraud::int) ** 2) AS brier_score
FROM ({LABELLED_SCORES_SQL}) GROUP BY ALL
"""
