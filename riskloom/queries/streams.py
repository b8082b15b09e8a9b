"""Streaming queries that replay a stored table in several batches, with one stop and restart."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.clock import timestamp_literal
from riskloom.models.registry import candidates, get_latest_usable_version
from riskloom.operators.reviews import build_review_state
from riskloom.plans.serving import activate
from riskloom.queries.intake import STORED_PAYMENT_FEATURES_SQL
from riskloom.queries.quality import DELIVERED_PAYMENTS_SQL, QUARANTINE_REASONS_SQL
from riskloom.queries.reporting import PAYMENT_FACTS_SQL
from riskloom.queries.scoring import CHECKED_MODELS_SQL, SNAPSHOT_PREDICTIONS_SQL
from riskloom.queries.workspace import create_scratch_store
from riskloom.sources.scratch import create_scratch_folder
from riskloom.sources.tables import read_table
from riskloom.streaming.account_features import start_account_features
from riskloom.streaming.batches import BatchTable
from riskloom.streaming.deliveries import DeliveryRouter
from riskloom.streaming.operations import (
    start_daily_series,
    start_intake,
    start_reviews,
)
from riskloom.streaming.replay import StreamReplay, run_with_restart
from riskloom.streaming.scoring import start_alerting, start_scoring
from riskloom.streaming.timeouts import TimeoutMonitor

MODEL_SWITCH_TIME = datetime(2025, 7, 1, tzinfo=UTC)


def stream_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest score requests as a stream and return the result of each request."""
    store = create_scratch_store(spark, folder)
    StreamReplay(store.read("score_requests"), "received_at").run(
        lambda source: start_intake(store, source)
    )
    return store.latest().read("request_results").drop("errors")


def stream_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Apply analyst review commands as a stream and return the state of each alert."""
    store = create_scratch_store(spark, folder)
    StreamReplay(store.read("review_commands"), "received_at").run(
        lambda source: start_reviews(store, source)
    )
    return build_review_state(
        *store.latest().read_all("alerts", "review_decisions", "alert_history")
    )


def stream_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate a payment stream into daily volume, alert and risk band metrics."""
    store = create_scratch_store(spark, folder)
    StreamReplay(store.read("stored_transactions"), "ingested_at").run(
        lambda source: start_daily_series(store, source)
    )
    return store.latest().read("daily_series")


DAILY_SERIES_SQL = f"""
SELECT event_date, count(*) AS transaction_count,
    count(*) FILTER (risk_band = 'low') AS band_low, count(*) FILTER (risk_band = 'medium') AS band_medium,
    count(*) FILTER (risk_band = 'high') AS band_high, count(*) FILTER (risk_band = 'critical') AS band_critical,
    count(*) - count(risk_band) AS unscored_count, count(alert) AS alert_count,
    sum(if(alert IS NULL, 0, amount))::decimal(28,2) AS amount_at_risk
FROM ({PAYMENT_FACTS_SQL}) GROUP BY event_date
"""


def stream_account_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the account's rolling payment count and mean amount as each payment arrives."""
    output = BatchTable(spark, create_scratch_folder(spark, "features"))
    replay = StreamReplay(
        read_table(spark, folder, "stored_transactions"), "ingested_at"
    )
    replay.run(lambda source: start_account_features(source, output))
    return output.read()


ARRIVAL_FEATURES_SQL = f"""
SELECT t.id AS transaction_id, account_id, ingested_at > t.event_time + INTERVAL 168 HOUR AS too_late,
    account_tx_count_1h, account_avg_amount_30d, amount_to_avg_ratio
FROM stored_transactions t
LEFT JOIN ({STORED_PAYMENT_FEATURES_SQL}) f ON f.id = t.id AND ingested_at <= t.event_time + INTERVAL 168 HOUR
"""


def stream_score_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Score a stream of feature snapshots with the active model and return alerts with explanations."""
    store = create_scratch_store(spark, folder)
    output = BatchTable(spark, create_scratch_folder(spark, "alerts"))
    StreamReplay(store.read("fraud_scores"), "scored_at").run(
        lambda source: start_alerting(store, source, output)
    )
    return output.read()


def stream_model_switch(spark: SparkSession, folder: str) -> DataFrame:
    """Score a stream, activating the latest usable candidate model partway through."""
    store = create_scratch_store(spark, folder)
    output = BatchTable(spark, create_scratch_folder(spark, "scores"))
    cutoffs = [
        timestamp_literal(MODEL_SWITCH_TIME),
        timestamp_literal(MODEL_SWITCH_TIME + timedelta(days=31)),
    ]
    replay = StreamReplay(store.read("fraud_scores"), "scored_at", cuts=cutoffs)

    def activate_latest_candidate() -> None:
        if version := get_latest_usable_version(
            candidates(store.read("model_versions"))
        ):
            activate(store, MODEL_SWITCH_TIME, version)

    first_step, *remaining_steps = replay.steps
    run_with_restart(
        lambda: start_scoring(store, replay.source, output),
        [first_step, activate_latest_candidate, *remaining_steps],
    )
    return output.read()


SWITCHED_SCORES_SQL = f"""
WITH successor AS (
    SELECT last(version ORDER BY created_at, version) AS version FROM ({CHECKED_MODELS_SQL})
    WHERE status = 'candidate' AND problem IS NULL
), served AS (
    SELECT id, coalesce(if(scored_at >= timestamptz '2025-07-01 00:00:00Z', version, NULL),
        (SELECT max(version) FROM model_versions WHERE status = 'active')) AS serving
    FROM fraud_scores, successor
)
SELECT served.id AS score_id, probability, risk_band, alerted, model_version, threshold
FROM served LEFT JOIN ({SNAPSHOT_PREDICTIONS_SQL}) v ON v.id = served.id AND model_version = serving
"""


def stream_delivery_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Route payment lines as their files arrive and return each with its quarantine reason, if any."""
    store = create_scratch_store(spark, folder)
    router = DeliveryRouter(spark, create_scratch_folder(spark, "routed"))
    StreamReplay(store.read("snapshot_lines"), "line_id").run(
        lambda source: router.start(store, source)
    )
    routed_df = router.read("valid").unionByName(
        router.read("quarantine"), allowMissingColumns=True
    )
    return routed_df.select("line_id", "id", "quarantine_reason")


ROUTED_LINES_SQL = f"""
WITH lines AS (
    SELECT *, CASE WHEN corrupt THEN 'corrupt_line'
        WHEN id IS NOT NULL AND line_id > min(line_id) OVER (PARTITION BY id) THEN 'duplicate_transaction'
    END AS refusal
    FROM ({DELIVERED_PAYMENTS_SQL})
), raw_transactions AS (
    FROM lines WHERE refusal IS NULL
)
SELECT line_id, id, quarantine_reason FROM ({QUARANTINE_REASONS_SQL})
UNION ALL SELECT line_id, id, refusal FROM lines WHERE refusal IS NOT NULL
"""


def stream_scoring_timeouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments with no result within two seconds, letting each stream run ahead in turn."""
    payment_replay = StreamReplay(
        read_table(spark, folder, "stored_transactions"), "ingested_at", deliveries=2
    )
    score_replay = StreamReplay(
        read_table(spark, folder, "fraud_scores"), "scored_at", deliveries=2
    )
    monitor = TimeoutMonitor(spark, create_scratch_folder(spark, "timeouts"))
    steps = [
        payment_replay.steps[0],
        *score_replay.steps,
        payment_replay.steps[1],
        monitor.close,
    ]
    run_with_restart(
        lambda: monitor.start(payment_replay.source, score_replay.source),
        steps,
        restart_before=-2,
    )
    return monitor.read()


TIMEOUTS_SQL = """
SELECT id AS transaction_id, account_id, ingested_at FROM stored_transactions t
WHERE failure_code IS NULL AND NOT EXISTS (
    FROM fraud_scores s
    WHERE s.transaction_id = t.id AND scored_at BETWEEN ingested_at AND ingested_at + INTERVAL 2 SECOND
)
"""
