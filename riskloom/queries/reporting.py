"""Dashboard, workload and monitoring queries over the operational tables."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import monitoring, reporting
from riskloom.plans.dashboard import recent_dashboards, refresh_daily_summary
from riskloom.queries.alerts import BANDED_SCORES_SQL
from riskloom.queries.reviews import LATEST_DECISIONS_SQL
from riskloom.queries.workspace import STORE_TIME, create_scratch_store
from riskloom.sources.tables import read_table, read_tables

REFRESH_TIMES = (
    datetime(2025, 7, 1, tzinfo=UTC),
    datetime(2025, 8, 1, tzinfo=UTC),
    None,
)

_FACT_TABLES = ("stored_transactions", "fraud_scores", "alerts", "review_decisions")

PAYMENT_FACTS_SQL = f"""
SELECT t.*, timezone('UTC', event_time)::date AS event_date, risk_band, a.id AS alert, status, outcome
FROM stored_transactions t LEFT JOIN ({BANDED_SCORES_SQL}) s ON transaction_id = t.id
LEFT JOIN alerts a ON fraud_score_id = s.id LEFT JOIN ({LATEST_DECISIONS_SQL}) ON alert_id = a.id
"""


def dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return reconciled totals, risk band and outcome counts, and daily trends for the last 7, 30 and 90 days."""
    return recent_dashboards(read_tables(spark, folder, *_FACT_TABLES), STORE_TIME)


DASHBOARDS_SQL = f"""
WITH facts AS (
    FROM unnest([7, 30, 90]) ranges(range_days) LEFT JOIN ({PAYMENT_FACTS_SQL})
    ON event_date >= date '2025-09-01' - range_days AND event_date < date '2025-09-01'
), days AS (
    SELECT range_days, event_date, count(*) AS transaction_count, count(alert) AS alert_count
    FROM facts WHERE id IS NOT NULL GROUP BY ALL
)
SELECT range_days, count(id) AS transaction_count, count(alert) AS alert_count,
    sum(if(alert IS NULL, 0, amount))::decimal(28,2) AS amount_at_risk,
    count(*) FILTER (risk_band = 'low') AS band_low, count(*) FILTER (risk_band = 'medium') AS band_medium,
    count(*) FILTER (risk_band = 'high') AS band_high, count(*) FILTER (risk_band = 'critical') AS band_critical,
    count(*) FILTER (outcome = 'confirmed_fraud') AS confirmed_fraud,
    count(*) FILTER (outcome = 'legitimate') AS legitimate, count(*) FILTER (outcome = 'needs_review') AS needs_review,
    alert_count - confirmed_fraud - legitimate - needs_review AS unlabeled,
    ARRAY(SELECT struct_pack(d.event_date, d.transaction_count, d.alert_count)
        FROM days d WHERE d.range_days = facts.range_days ORDER BY d.event_date) AS series
FROM facts GROUP BY range_days
"""


def daily_summary_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the daily summary at three successive cutoffs and return its contents after each refresh."""
    store = create_scratch_store(spark, folder)
    summary_dfs = []
    for refresh_number, cutoff in enumerate(REFRESH_TIMES, 1):
        refresh_daily_summary(store, cutoff)
        summary_dfs.append(
            store.read("daily_summary").select(
                F.lit(refresh_number).alias("refresh_number"), "*"
            )
        )
    return reduce(DataFrame.union, summary_dfs)


REFRESHED_SUMMARIES_SQL = """
WITH refreshes(refresh_number, cutoff) AS (
    VALUES (1, timestamptz '2025-07-01 00:00:00Z'), (2, timestamptz '2025-08-01 00:00:00Z'), (3, timestamptz 'infinity')
), facts AS (
    SELECT refresh_number, timezone('UTC', event_time)::date AS event_date, amount, a.id AS alert, outcome
    FROM refreshes JOIN stored_transactions t ON ingested_at < cutoff
    LEFT JOIN fraud_scores s ON transaction_id = t.id AND scored_at < cutoff
    LEFT JOIN alerts a ON fraud_score_id = s.id AND a.created_at < cutoff
    LEFT JOIN review_decisions d ON alert_id = a.id AND d.created_at < cutoff
    QUALIFY row_number() OVER (PARTITION BY refresh_number, t.id ORDER BY d.created_at DESC, d.id DESC) = 1
)
SELECT refresh_number, event_date, count(*) AS transaction_count, count(alert) AS alert_count,
    sum(if(alert IS NULL, 0, amount))::decimal(28,2) AS amount_at_risk,
    count(*) FILTER (outcome = 'confirmed_fraud') AS confirmed_fraud,
    count(*) FILTER (outcome = 'legitimate') AS legitimate, count(*) FILTER (outcome = 'needs_review') AS needs_review,
    alert_count - confirmed_fraud - legitimate - needs_review AS unlabeled
FROM facts GROUP BY refresh_number, event_date
"""


def amount_at_risk_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate transaction volume and amount at risk by currency, country and channel."""
    facts_df = reporting.payment_facts(*read_tables(spark, folder, *_FACT_TABLES))
    return reporting.amount_at_risk(facts_df, "currency", "country", "channel")


RISK_BREAKDOWN_SQL = f"""
SELECT currency, country, channel, count(*) AS transaction_count, sum(amount)::decimal(28,2) AS total_amount,
    count(alert) AS alert_count, sum(if(alert IS NULL, 0, amount))::decimal(28,2) AS amount_at_risk,
    sum(if(status IN ('open', 'in_review'), amount, 0))::decimal(28,2) AS unresolved_amount,
    sum(if(outcome = 'confirmed_fraud', amount, 0))::decimal(28,2) AS confirmed_amount
FROM ({PAYMENT_FACTS_SQL}) GROUP BY ALL
"""


def merchant_alert_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten merchants by alert count in each category."""
    facts_df = reporting.payment_facts(
        *read_tables(spark, folder, "stored_transactions", "fraud_scores", "alerts")
    )
    return reporting.merchant_alert_ranking(
        facts_df, read_table(spark, folder, "merchants")
    )


MERCHANT_RANKING_SQL = f"""
WITH totals AS (
    SELECT merchant_id AS id, count(*) AS transaction_count, count(alert) AS alert_count,
        count(DISTINCT account_id) FILTER (alert IS NOT NULL) AS alerted_accounts
    FROM ({PAYMENT_FACTS_SQL}) GROUP BY merchant_id HAVING alert_count > 0
)
SELECT category_code, row_number() OVER (
        PARTITION BY category_code ORDER BY alert_count DESC, transaction_count, external_ref)::int AS position,
    external_ref AS merchant_ref, risk_tier, transaction_count, alert_count, alerted_accounts,
    alert_count / transaction_count AS alert_rate
FROM totals JOIN merchants USING (id) QUALIFY position <= 10
"""


def daily_alert_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count open, in-review and closed alerts at the end of each day."""
    return reporting.daily_alert_backlog(read_table(spark, folder, "alert_history"))


ALERT_BACKLOG_SQL = """
WITH events AS (
    SELECT *, timezone('UTC', created_at)::date AS day
    FROM alert_history WHERE to_status IN ('open', 'in_review', 'closed')
), states AS (
    SELECT backlog_date, alert_id, min(day) AS first_day, last(to_status ORDER BY created_at, id) AS status
    FROM (SELECT DISTINCT day AS backlog_date FROM events) JOIN events ON day <= backlog_date GROUP BY ALL
)
SELECT backlog_date, count(*) FILTER (first_day = backlog_date) AS new_count,
    count(*) FILTER (status = 'open') AS open_count, count(*) FILTER (status = 'in_review') AS in_review_count,
    count(*) FILTER (status = 'closed') AS closed_count
FROM states GROUP BY backlog_date
"""


def review_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the time from alert creation to first decision, by week and risk band."""
    return reporting.review_turnaround(
        *read_tables(spark, folder, "alerts", "fraud_scores", "review_decisions")
    )


TURNAROUND_SQL = f"""
WITH waits AS (
    SELECT date_trunc('week', timezone('UTC', a.created_at))::date AS week_start, risk_band,
        (SELECT min(epoch_us(d.created_at)) FROM review_decisions d WHERE alert_id = a.id)
            - epoch_us(a.created_at) AS us
    FROM alerts a JOIN ({BANDED_SCORES_SQL}) s ON s.id = fraud_score_id
), listed AS (
    SELECT week_start, risk_band, count(*) AS alert_count, count(us) AS n,
        list(greatest(us, 0) // 1000000 ORDER BY us) FILTER (us IS NOT NULL) AS sorted
    FROM waits GROUP BY ALL
)
SELECT week_start, risk_band, alert_count, n AS decided_count, sorted[ceil(n / 2)::int] AS median_seconds,
    sorted[ceil(9 * n / 10)::int] AS p90_seconds, sorted[-1] AS max_seconds
FROM listed
"""


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of each served feature per model, within a small rank error."""
    return monitoring.compute_feature_quantiles(
        read_table(spark, folder, "fraud_scores")
    )


def approx_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct active accounts and devices per day and over a trailing 30-day window."""
    return monitoring.estimate_active_accounts(
        read_table(spark, folder, "raw_transactions")
    )


def approx_scoring_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Report approximate daily scoring latencies and whether 99% of transactions were scored within two seconds."""
    return monitoring.compute_scoring_latency(
        *read_tables(spark, folder, "stored_transactions", "fraud_scores")
    )
