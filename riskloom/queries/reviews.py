"""Queries for analyst review commands, decisions and the audit trail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import audit, reviews
from riskloom.plans.reviews import apply_commands
from riskloom.queries.workspace import create_scratch_store
from riskloom.sources.tables import read_table, read_tables


def latest_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest decision for each alert and whether its outcome was ever revised."""
    return reviews.get_latest_decisions(read_table(spark, folder, "review_decisions"))


LATEST_DECISIONS_SQL = """
SELECT alert_id, id AS decision_id, outcome, note, reviewer_ref, created_at AS decided_at,
    count(*) OVER alert AS decision_count, count(DISTINCT outcome) OVER alert > 1 AS revised
FROM review_decisions WINDOW alert AS (PARTITION BY alert_id)
QUALIFY row_number() OVER (alert ORDER BY created_at DESC, id DESC) = 1
"""


def apply_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Run status commands through the alert state machine in order and return the result of each."""
    resolved_df = reviews.resolve_status_changes(
        *read_tables(spark, folder, "review_commands", "alerts")
    )
    return resolved_df.select(
        "command_id",
        "alert_id",
        "result",
        "status_before",
        "status_after",
        "event_type",
    )


STATUS_CHANGES_SQL = """
WITH RECURSIVE commands AS (
    SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY received_at, command_id) AS step
    FROM (SELECT DISTINCT * FROM review_commands WHERE kind = 'status')
), states(alert_id, step, status) AS (
    SELECT id, 1::bigint, status FROM alerts
    UNION ALL
    SELECT alert_id, step + 1, if(status || '>' || target_status IN (
        'open>in_review', 'open>closed', 'in_review>open', 'in_review>closed', 'closed>open'), target_status, status)
    FROM states JOIN commands USING (alert_id, step)
)
SELECT command_id, c.alert_id, CASE
        WHEN (target_status IN ('open', 'in_review', 'closed')) IS NOT TRUE THEN 'invalid_status'
        WHEN old.status IS NULL THEN 'unknown_alert'
        WHEN old.status = new.status THEN 'refused' ELSE 'accepted' END AS result,
    old.status AS status_before, new.status AS status_after,
    CASE WHEN result = 'accepted' THEN if(new.status = 'open', 'reopened', 'status_changed') END AS event_type
FROM commands c
LEFT JOIN states old ON old.alert_id = c.alert_id AND old.step = c.step
LEFT JOIN states new ON new.alert_id = c.alert_id AND new.step = c.step + 1
"""


def record_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Apply decision commands and return each result with the decision appended to the store, if any."""
    store = create_scratch_store(spark, folder)
    apply_commands(
        store, store.read("review_commands").filter(F.col("kind") == "decision")
    )
    decisions_df = reviews.add_decision_numbers(
        store.read("review_decisions")
    ).selectExpr(
        "command_id",
        "id AS decision_id",
        "decision_number",
        "outcome",
        "note",
        "reviewer_ref",
        "created_at",
    )
    return (
        store.read("command_results")
        .drop("kind")
        .join(decisions_df, "command_id", "left")
    )


RECORDED_DECISIONS_SQL = """
WITH resolved AS (
    SELECT DISTINCT *, CASE
        WHEN (outcome IN ('confirmed_fraud', 'legitimate', 'needs_review')) IS NOT TRUE THEN 'invalid_outcome'
        WHEN length(note) > 2000 THEN 'note_too_long'
        WHEN alert_id NOT IN (SELECT id FROM alerts) THEN 'unknown_alert' ELSE 'accepted' END AS result,
        sha1(unhex('d4c1c96bf9ba49f08207c7ae103c64ea') || encode('decision:' || command_id)) AS h
    FROM review_commands WHERE kind = 'decision'
), appended AS (
    SELECT command_id, printf('%s-%s-5%s-%x%s-%s',
            h[1:8], h[9:12], h[14:16], ('0x' || h[17])::int % 4 + 8, h[18:20], h[21:32]) AS decision_id,
        (SELECT count(*) FROM review_decisions d WHERE d.alert_id = resolved.alert_id)
            + row_number() OVER (PARTITION BY alert_id ORDER BY received_at, command_id) AS decision_number,
        outcome, note, actor_ref AS reviewer_ref, received_at AS created_at
    FROM resolved WHERE result = 'accepted'
)
FROM (SELECT command_id, alert_id, result FROM resolved) LEFT JOIN appended USING (command_id)
"""


def alert_review_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all review commands to the store and return the final state of each alert."""
    store = create_scratch_store(spark, folder)
    apply_commands(store, store.read("review_commands"))
    return reviews.build_review_state(
        *store.read_all("alerts", "review_decisions", "alert_history")
    )


REVIEWED_ALERTS_SQL = f"""
WITH moves AS (
    SELECT alert_id, count(*) AS moves, max(received_at) AS moved_at,
        last(status_after ORDER BY received_at, command_id) AS moved_to
    FROM ({STATUS_CHANGES_SQL}) JOIN (SELECT DISTINCT command_id, received_at FROM review_commands) USING (command_id)
    WHERE result = 'accepted' GROUP BY alert_id
), verdicts AS (
    SELECT alert_id, count(*) AS decisions, count(command_id) AS new_decisions,
        last(outcome ORDER BY created_at, command_id NULLS FIRST, id) AS latest_outcome
    FROM (FROM review_decisions UNION ALL BY NAME FROM ({RECORDED_DECISIONS_SQL}) WHERE result = 'accepted')
    GROUP BY alert_id
)
SELECT a.id AS alert_id, coalesce(moved_to, status) AS status, coalesce(moved_at, updated_at) AS updated_at,
    coalesce(decisions, 0) AS decision_count,
    (SELECT count(*) FROM alert_history h WHERE h.alert_id = a.id) + coalesce(m.moves, 0) + coalesce(new_decisions, 0)
        AS event_count,
    latest_outcome
FROM alerts a LEFT JOIN moves m ON m.alert_id = a.id LEFT JOIN verdicts v ON v.alert_id = a.id
"""


def audit_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each alert's audit events in sequence, with the resulting status and any linked decision."""
    return audit.build_audit_timeline(
        *read_tables(spark, folder, "alert_history", "review_decisions")
    )


AUDIT_TIMELINE_SQL = """
SELECT h.id AS event_id, h.alert_id, row_number() OVER trail AS position, event_type, actor_ref, h.created_at,
    last_value(to_status IGNORE NULLS) OVER trail AS status_after, outcome, note
FROM alert_history h LEFT JOIN review_decisions d ON d.id = review_decision_id
WINDOW trail AS (PARTITION BY h.alert_id ORDER BY h.created_at, h.id)
"""


def audit_alert_history(spark: SparkSession, folder: str) -> DataFrame:
    """Find alerts whose audit trail is incomplete or inconsistent with their status and decisions."""
    return audit.audit_alert_history(
        *read_tables(spark, folder, "alerts", "alert_history", "review_decisions")
    )


AUDIT_TRAIL_VIOLATIONS_SQL = """
WITH moves AS (
    SELECT *, lag(to_status) OVER trail AS expected, lead(id) OVER trail IS NULL AS is_last
    FROM alert_history WHERE to_status IS NOT NULL WINDOW trail AS (PARTITION BY alert_id ORDER BY created_at, id)
), findings(alert_id, problem) AS (
    SELECT id, 'missing_created' FROM alerts
    WHERE id NOT IN (SELECT alert_id FROM alert_history WHERE event_type = 'created')
    UNION ALL
    SELECT alert_id, 'broken_chain' FROM moves WHERE expected IS NOT NULL AND from_status IS DISTINCT FROM expected
    UNION ALL
    SELECT alert_id, 'status_mismatch' FROM moves JOIN alerts a ON a.id = alert_id WHERE is_last AND status <> to_status
    UNION ALL
    SELECT alert_id, 'unlogged_decision' FROM review_decisions d
    WHERE NOT EXISTS (FROM alert_history h WHERE h.alert_id = d.alert_id AND review_decision_id = d.id)
)
SELECT alert_id, problem, count(*) AS occurrences FROM findings WHERE alert_id IN (SELECT id FROM alerts) GROUP BY ALL
"""
