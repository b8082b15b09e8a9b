"""Model registry, scoring and explanation queries over feature snapshots and transaction history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.features import (
    invalid_feature_names,
    feature_values,
    is_within_bounds,
)
from riskloom.functions.risk import explanation_status, rank_factors
from riskloom.models import registry, scoring
from riskloom.operators import monitoring
from riskloom.operators.features import build_features_from_raw
from riskloom.plans import serving
from riskloom.queries.features import FEATURE_LIST, TRAINING_FEATURES_SQL
from riskloom.queries.quality import VALID_PAYMENTS_SQL
from riskloom.queries.workspace import MONTH_END, create_scratch_store
from riskloom.sources.scratch import create_scratch_folder
from riskloom.sources.tables import read_history, read_table


def _read_feature_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fraud_scores").select(
        F.col("id").alias("score_id"), "feature_values"
    )


def _load_active_model(spark: SparkSession, folder: str) -> registry.Model | None:
    return registry.load_active_model(read_table(spark, folder, "model_versions"))


def verify_models(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each registered model is usable for scoring, with its first validation failure, if any."""
    return registry.verify_models(read_table(spark, folder, "model_versions")).select(
        "version", "usable", "problem"
    )


CHECKED_MODELS_SQL = f"""
WITH parsed AS (
    SELECT *, from_json(CASE WHEN json_valid(artifact) THEN artifact END, '{{"base_margin": "double", "trees": [[{{
        "feature": "varchar", "split": "double", "left": "int", "right": "int", "leaf": "double", "cover": "double"
    }}]]}}') AS model
    FROM model_versions
)
SELECT *, CASE
    WHEN artifact IS NULL THEN 'artifact_missing'
    WHEN NOT regexp_full_match(artifact_sha256, '[0-9a-f]{{64}}') OR threshold NOT BETWEEN 0 AND 1
        THEN 'invalid_metadata'
    WHEN feature_version <> '1.0.0' THEN 'incompatible_features'
    WHEN sha256(artifact) <> artifact_sha256 THEN 'hash_mismatch'
    WHEN (model.base_margin IS NOT NULL AND list_bool_and([list_bool_and(list_transform(tree, lambda n, i: (
        n.cover > 0 AND (n.leaf IS NOT NULL OR n.feature IN string_split('{FEATURE_LIST}', ', ') AND n.split IS NOT NULL
        AND n.left BETWEEN i AND len(tree) - 1 AND n.right BETWEEN i AND len(tree) - 1)
    ) IS TRUE)) IS TRUE FOR tree IN model.trees])) IS NOT TRUE THEN 'unreadable'
END AS problem
FROM parsed
"""
MODEL_PROBLEMS_SQL = (
    f"SELECT version, problem IS NULL AS usable, problem FROM ({CHECKED_MODELS_SQL})"
)

# Cumulative margin after each tree of each usable model. Requires a table inputs(id, x) of feature vectors.
STAGED_MARGINS_SQL = f"""
WITH RECURSIVE trees AS (
    SELECT version, model.base_margin, unnest(model.trees) AS nodes, generate_subscripts(model.trees, 1) AS tree
    FROM ({CHECKED_MODELS_SQL}) WHERE problem IS NULL
), nodes AS (
    SELECT version, tree, base_margin, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes) AS n FROM trees
), walk AS (
    SELECT id, x, version, tree, 0 AS place FROM inputs, trees
    UNION ALL
    SELECT id, x, version, tree, if(
        nullif(x[list_position(string_split('{FEATURE_LIST}', ', '), n.feature)], 'nan'::double) >= n.split,
        n.right, n.left)
    FROM walk JOIN nodes USING (version, tree, place) WHERE n.leaf IS NULL
)
SELECT id, version, tree, base_margin + sum(n.leaf) OVER (PARTITION BY id, version ORDER BY tree) AS margin
FROM walk JOIN nodes USING (version, tree, place) WHERE n.leaf IS NOT NULL
"""
# Predictions from each usable model. Requires the same inputs table.
PREDICTIONS_SQL = f"""
SELECT s.id, p, p::decimal(8,7) AS probability,
    CASE WHEN p < 0.3 THEN 'low' WHEN p < 0.7 THEN 'medium' WHEN p < 0.9 THEN 'high' ELSE 'critical' END AS risk_band,
    p >= threshold AS alerted, version AS model_version, threshold, status AS model_status,
    version = (SELECT max(version) FROM model_versions WHERE status = 'active') AS is_active
FROM (SELECT id, version, 1 / (1 + exp(-arg_max(margin, tree))) AS p FROM ({STAGED_MARGINS_SQL}) GROUP BY ALL) s
JOIN model_versions USING (version)
"""
SNAPSHOT_INPUTS_SQL = f"SELECT id, [{FEATURE_LIST}] AS x FROM (SELECT id, unnest(feature_values) FROM fraud_scores)"
SNAPSHOT_PREDICTIONS_SQL = (
    f"WITH inputs AS ({SNAPSHOT_INPUTS_SQL}) FROM ({PREDICTIONS_SQL})"
)
HISTORY_PREDICTIONS_SQL = f"""
WITH inputs AS (SELECT id, [{FEATURE_LIST}] AS x FROM ({TRAINING_FEATURES_SQL})) FROM ({PREDICTIONS_SQL})
"""


def model_activation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Try to activate each candidate model and return the updated registry with any rejection reasons."""
    registry_df = serving.activate(create_scratch_store(spark, folder), MONTH_END)
    return registry_df.select("version", "status", "activated_at", "refusal")


ACTIVATED_REGISTRY_SQL = f"""
WITH asked AS (
    SELECT *, status = 'candidate' AND problem IS NULL AS accepted FROM ({CHECKED_MODELS_SQL})
), winner AS (
    SELECT version FROM asked WHERE accepted ORDER BY created_at DESC, version DESC LIMIT 1
)
SELECT version, CASE WHEN version IN (FROM winner) THEN 'active'
        WHEN accepted OR status = 'active' AND EXISTS (FROM winner) THEN 'retired' ELSE status END AS status,
    if(accepted, timestamptz '2025-10-01 00:00:00Z', activated_at) AS activated_at,
    if(asked.status = 'candidate', problem, NULL) AS refusal
FROM asked
"""


def active_model_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active model's metadata, threshold and evaluation metrics, or the reason they are unavailable."""
    return registry.active_model_summary(read_table(spark, folder, "model_versions"))


ACTIVE_MODEL_SQL = """
WITH active AS (
    SELECT version, feature_version, dataset_id, threshold, activated_at,
        metrics.true_positive, metrics.false_positive, metrics.true_negative, metrics.false_negative,
        metrics.alert_volume, metrics.precision, metrics.recall, metrics.pr_auc
    FROM model_versions WHERE status = 'active' AND activated_at IS NOT NULL ORDER BY version DESC LIMIT 1
)
SELECT CASE WHEN version IS NOT NULL THEN 'available'
    WHEN EXISTS (FROM active) THEN 'metrics_incomplete' ELSE 'no_active_model' END AS availability, shown.*
FROM (SELECT 1) LEFT JOIN (FROM active WHERE COLUMNS(*) IS NOT NULL) shown ON true
"""


def check_feature_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """List the missing or out-of-bounds features in each stored feature snapshot."""
    features = F.col("feature_values")
    return _read_feature_snapshots(spark, folder).select(
        "score_id",
        is_within_bounds(features).alias("within_bounds"),
        invalid_feature_names(features).alias("failing_features"),
    )


# Missing or out-of-bounds features per row. Requires a table inputs(id, x) of feature vectors.
BOUNDS_CHECK_SQL = f"""
SELECT id, [string_split('{FEATURE_LIST}', ', ')[i] FOR i IN range(1, 9) IF (
    x[i] BETWEEN [0, -1, -1, 0, 0, 0, 0, 0][i] AND [1e7, 1, 1, 1e5, 1e7, 1e5, 1, 1][i]) IS NOT TRUE] AS failing
FROM inputs
"""
SNAPSHOT_BOUNDS_SQL = f"""
WITH inputs AS ({SNAPSHOT_INPUTS_SQL})
SELECT id AS score_id, failing = [] AS within_bounds, failing AS failing_features FROM ({BOUNDS_CHECK_SQL})
"""


def score_stored_features(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore every stored feature snapshot with the active model."""
    return scoring.score_transactions(
        _read_feature_snapshots(spark, folder), _load_active_model(spark, folder)
    ).drop("feature_values")


SNAPSHOT_SCORES_SQL = f"""
SELECT id AS score_id, probability, risk_band, alerted, model_version, threshold
FROM ({SNAPSHOT_PREDICTIONS_SQL}) WHERE is_active
"""


def score_history(spark: SparkSession, folder: str) -> DataFrame:
    """Score all valid historical transactions with the active model and return the stored scores."""
    features_df = build_features_from_raw(*read_history(spark, folder))
    return serving.score_history(
        features_df,
        read_table(spark, folder, "model_versions"),
        create_scratch_folder(spark, "scores"),
    )


HISTORY_SCORES_SQL = f"""
SELECT id, event_date, probability, risk_band, alerted, model_version, threshold
FROM ({HISTORY_PREDICTIONS_SQL}) JOIN ({TRAINING_FEATURES_SQL}) USING (id) WHERE is_active
"""


def scenario_detection_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the active model's detection and false positive rates by scenario."""
    features_df = build_features_from_raw(*read_history(spark, folder)).withColumn(
        "feature_values", feature_values()
    )
    return monitoring.compute_detection_rates(
        scoring.score_transactions(features_df, _load_active_model(spark, folder))
    )


DETECTION_RATES_SQL = f"""
SELECT scenario, is_fraud, count(*) AS transaction_count, count(*) FILTER (alerted) AS alerted_count,
    avg(alerted::int) AS alert_rate, sum(amount)::decimal(28,2) AS total_amount,
    sum(if(alerted, amount, 0))::decimal(28,2) AS alerted_amount
FROM ({HISTORY_PREDICTIONS_SQL}) JOIN ({VALID_PAYMENTS_SQL}) USING (id) WHERE is_active GROUP BY ALL
"""


def shadow_band_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each usable candidate's risk bands and alerts with the active model's on stored feature snapshots."""
    snapshots_df = _read_feature_snapshots(spark, folder)
    active_model = _load_active_model(spark, folder)
    return registry.report_by_model(
        registry.candidates(read_table(spark, folder, "model_versions")),
        lambda candidates: monitoring.compute_risk_band_shift(
            scoring.compute_shadow_scores(snapshots_df, active_model, candidates)
        ),
    )


BAND_SHIFT_SQL = f"""
WITH verdicts AS ({SNAPSHOT_PREDICTIONS_SQL})
SELECT c.model_version AS candidate_version, a.risk_band AS active_band, c.risk_band AS candidate_band,
    count(*) AS score_count, count(*) FILTER (a.alerted AND c.alerted) AS alerts_kept,
    count(*) FILTER (a.alerted < c.alerted) AS alerts_added, count(*) FILTER (a.alerted > c.alerted) AS alerts_dropped
FROM verdicts a JOIN verdicts c USING (id) WHERE a.is_active AND c.model_status = 'candidate' GROUP BY ALL
"""


def feature_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's exact contribution to the active model's log-odds for every stored feature snapshot."""
    return scoring.compute_feature_contributions(
        _read_feature_snapshots(spark, folder), _load_active_model(spark, folder)
    )


def explanation_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each score's stored feature contributions into ranked, labeled explanation factors."""
    contributions = F.col("contributions")
    return read_table(spark, folder, "fraud_scores").select(
        F.col("id").alias("score_id"),
        explanation_status(contributions).alias("explanation_status"),
        rank_factors(contributions).alias("factors"),
    )


STORED_CONTRIBUTIONS_SQL = f"""
SELECT id, model_version_id, probability >= threshold AS alerted, place, contributions[place] AS contribution,
    string_split('{FEATURE_LIST}', ', ')[place] AS feature,
    row_number() OVER (PARTITION BY id ORDER BY abs(contribution) DESC, place) AS strength
FROM fraud_scores, range(1, 9) places(place)
WHERE len(contributions) = 8 AND len([c FOR c IN contributions IF isfinite(c)]) = 8
"""
RANKED_FACTORS_SQL = f"""
WITH ranked AS (
    SELECT id, list(struct_pack(feature, label := [
        'Transaction amount', 'Time of day (sine)', 'Time of day (cosine)', 'Recent transaction frequency',
        'Typical account amount', 'Amount compared with account average', 'Country differs from account home',
        'Merchant risk tier'
    ][place], direction := if(contribution >= 0, 'higher', 'lower'), contribution) ORDER BY strength) AS factors
    FROM ({STORED_CONTRIBUTIONS_SQL}) GROUP BY id
)
SELECT id AS score_id, if(factors IS NULL, 'unavailable', 'available') AS explanation_status,
    coalesce(factors, []) AS factors
FROM fraud_scores LEFT JOIN ranked USING (id)
"""


def factor_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute feature importance per model from stored scores, including how often each is an alert's top factor."""
    return monitoring.compute_feature_importance(
        read_table(spark, folder, "fraud_scores")
    )


FACTOR_IMPORTANCE_SQL = f"""
SELECT model_version_id, feature, count(*) AS score_count, avg(abs(contribution)) AS mean_abs_contribution,
    count(*) FILTER (contribution >= 0) AS higher_count, count(*) FILTER (strength = 1) AS top_count,
    count(*) FILTER (strength = 1 AND alerted) AS alert_top_count
FROM ({STORED_CONTRIBUTIONS_SQL}) GROUP BY ALL
"""
