"""Analyst-facing queries: payment results, the alert queue, searches and alert details."""

from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.clock import TimeRange
from riskloom.operators import alerts
from riskloom.operators.alerts import AlertSearch, QueueKey
from riskloom.queries.scoring import RANKED_FACTORS_SQL
from riskloom.sources.tables import read_table, read_tables

OPEN_ALERTS = AlertSearch(
    TimeRange(datetime(2025, 8, 2, tzinfo=UTC), datetime(2025, 9, 2, tzinfo=UTC)),
    "open",
)
PAGE_CURSOR = QueueKey(
    Decimal("0.9"),
    datetime(2025, 7, 1, tzinfo=UTC),
    "80000000-0000-0000-0000-000000000000",
)
SUMMER_RANGE = TimeRange(
    datetime(2025, 6, 1, tzinfo=UTC), datetime(2025, 9, 1, tzinfo=UTC)
)
SAVED_SEARCHES = {
    "risky_online": AlertSearch(min_risk=Decimal("0.7"), channel="ecommerce"),
    "merchant_closed": AlertSearch(merchant_ref="MR00000000", status="closed"),
    "summer_gb": AlertSearch(
        SUMMER_RANGE, country="GB", min_amount=Decimal(100), max_amount=Decimal(1000)
    ),
    "everything": AlertSearch(merchant_ref="", channel="", country=""),
}


def _read_alert_context(spark: SparkSession, folder: str) -> DataFrame:
    tables = read_tables(
        spark, folder, "alerts", "fraud_scores", "stored_transactions", "merchants"
    )
    return alerts.alert_context(*tables)


BANDED_SCORES_SQL = """
SELECT *, CASE WHEN probability < 0.3 THEN 'low' WHEN probability < 0.7 THEN 'medium'
    WHEN probability < 0.9 THEN 'high' ELSE 'critical' END AS risk_band
FROM fraud_scores
"""
ALERT_SUMMARIES_SQL = f"""
SELECT a.id AS alert_id, transaction_id, probability, risk_band, amount, currency, external_ref AS merchant_ref,
    channel, t.country, status, a.created_at
FROM alerts a JOIN ({BANDED_SCORES_SQL}) s ON s.id = fraud_score_id
JOIN stored_transactions t ON t.id = transaction_id JOIN merchants m ON m.id = merchant_id
"""


def transaction_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result for each payment id in the store: its score and alert, a scoring failure, or not found."""
    tables = read_tables(
        spark, folder, "stored_transactions", "fraud_scores", "model_versions", "alerts"
    )
    return alerts.transaction_results(*tables)


TRANSACTION_RESULTS_SQL = f"""
SELECT t.id AS transaction_id, if(s.id IS NULL, 'scoring_failed', 'scored') AS status, ingested_at,
    if(s.id IS NULL, failure_code, NULL) AS failure_code, s.id AS score_id, probability, risk_band, s.threshold,
    scored_at, version AS model_version, feature_version, a.id AS alert_id
FROM stored_transactions t LEFT JOIN ({BANDED_SCORES_SQL}) s ON s.transaction_id = t.id
LEFT JOIN model_versions m ON m.id = model_version_id LEFT JOIN alerts a ON fraud_score_id = s.id
UNION ALL BY NAME
SELECT transaction_id, 'not_found' AS status FROM fraud_scores
WHERE transaction_id NOT IN (SELECT id FROM stored_transactions)
"""


def alert_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first page of the last month's open alerts, highest risk first."""
    return alerts.alert_page(_read_alert_context(spark, folder), OPEN_ALERTS).drop(
        "is_next_key"
    )


FIRST_PAGE_SQL = f"""
SELECT *, row_number() OVER (ORDER BY probability DESC, created_at DESC, alert_id DESC)::int AS position,
    count(*) OVER () > 50 AS has_more
FROM ({ALERT_SUMMARIES_SQL})
WHERE status = 'open'
    AND created_at >= timestamptz '2025-08-02 00:00:00Z' AND created_at < timestamptz '2025-09-02 00:00:00Z'
QUALIFY position <= 50
"""


def alert_page_after(spark: SparkSession, folder: str) -> DataFrame:
    """Return the page of the unfiltered alert queue after a pagination cursor, using the maximum page size."""
    return alerts.alert_page(
        _read_alert_context(spark, folder),
        limit=alerts.MAX_PAGE_SIZE,
        after=PAGE_CURSOR,
    )


NEXT_PAGE_SQL = f"""
SELECT *, row_number() OVER (ORDER BY probability DESC, created_at DESC, alert_id DESC)::int AS position,
    count(*) OVER () > 200 AS has_more, has_more AND position = 200 AS is_next_key
FROM ({ALERT_SUMMARIES_SQL})
WHERE (probability, created_at, alert_id)
    < (0.9, timestamptz '2025-07-01 00:00:00Z', '80000000-0000-0000-0000-000000000000')
QUALIFY position <= 200
"""


def filter_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts that match the saved searches, one row per alert and matching search."""
    return alerts.filter_alerts(_read_alert_context(spark, folder), SAVED_SEARCHES)


SEARCH_RESULTS_SQL = f"""
WITH summaries AS ({ALERT_SUMMARIES_SQL})
SELECT 'everything' AS search_name, * FROM summaries
UNION ALL SELECT 'risky_online', * FROM summaries WHERE probability >= 0.7 AND channel = 'ecommerce'
UNION ALL SELECT 'merchant_closed', * FROM summaries WHERE merchant_ref = 'MR00000000' AND status = 'closed'
UNION ALL SELECT 'summer_gb', * FROM summaries WHERE country = 'GB' AND amount BETWEEN 100 AND 1000
    AND created_at >= timestamptz '2025-06-01 00:00:00Z' AND created_at < timestamptz '2025-09-01 00:00:00Z'
"""


def alert_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return each alert's details: payment, score, ranked factors, history and decisions."""
    tables = read_tables(
        spark, folder, "model_versions", "alert_history", "review_decisions"
    )
    return alerts.alert_detail(_read_alert_context(spark, folder), *tables)


ALERT_DETAILS_SQL = f"""
SELECT a.id AS alert_id, a.status, a.created_at, external_ref AS merchant_ref,
    struct_pack(t.id, account_id, merchant_id, event_time, amount, currency, channel, t.country, t.region,
        device_id, ip_hash) AS payment,
    struct_pack(s.id, probability, risk_band, s.threshold, model_version := version, feature_version, scored_at)
        AS score,
    factors,
    ARRAY(SELECT struct_pack(h.id, event_type, from_status, to_status, actor_ref, h.created_at)
        FROM alert_history h WHERE h.alert_id = a.id ORDER BY h.created_at, h.id) AS history,
    ARRAY(SELECT struct_pack(d.id, outcome, note, reviewer_ref, d.created_at)
        FROM review_decisions d WHERE d.alert_id = a.id ORDER BY d.created_at, d.id) AS decisions,
    'Model factors indicate statistical influence, not proof or cause of fraud.' AS disclaimer
FROM alerts a JOIN ({BANDED_SCORES_SQL}) s ON s.id = fraud_score_id JOIN ({RANKED_FACTORS_SQL}) ON score_id = s.id
JOIN stored_transactions t ON t.id = transaction_id JOIN merchants m ON m.id = merchant_id
LEFT JOIN model_versions v ON v.id = model_version_id
"""


def lookup_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each alert id in ``review_commands`` and return its summary or the reason the lookup failed."""
    requested_ids = read_table(spark, folder, "review_commands").select("alert_id")
    return alerts.lookup_alerts(_read_alert_context(spark, folder), requested_ids)


ALERT_LOOKUPS_SQL = f"""
WITH asked AS (
    SELECT DISTINCT alert_id AS requested_id,
        regexp_full_match(alert_id, '[0-9a-fA-F]{{8}}(-[0-9a-fA-F]{{4}}){{3}}-[0-9a-fA-F]{{12}}') AS well_formed
    FROM review_commands
)
SELECT requested_id, CASE WHEN NOT well_formed THEN 'invalid_id' WHEN alert_id IS NULL THEN 'not_found'
    ELSE 'found' END AS result, s.*
FROM asked LEFT JOIN ({ALERT_SUMMARIES_SQL}) s ON alert_id = if(well_formed, lower(requested_id), NULL)
"""
