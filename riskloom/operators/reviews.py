"""Processing of analyst commands on alerts: status transitions, review decisions and audit records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.identity import derive_id
from riskloom.operators.skew import Ordering, filter_by_keys
from riskloom.schemas import ALERT_STATUSES, OUTCOMES

COMMAND_ORDER = ("received_at", "command_id")
MAX_NOTE_LENGTH = 2_000


def get_audit_sort_columns(df: DataFrame) -> list[str]:
    """Return the sort columns for an alert's decisions or events.

    Rows written by this library include a ``command_id``, which breaks ties between equal timestamps.
    """
    return [name for name in ("created_at", "command_id", "id") if name in df.columns]


def get_latest_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest decision for each alert, and whether any earlier decision had a different outcome."""
    latest = F.max(
        F.struct(*get_audit_sort_columns(decisions), "outcome", "note", "reviewer_ref")
    )
    per_alert = decisions.groupBy("alert_id").agg(
        latest.alias("latest"),
        F.count("*").alias("decision_count"),
        (F.min("outcome") != F.max("outcome")).alias("revised"),
    )
    return per_alert.select(
        "alert_id",
        F.col("latest.id").alias("decision_id"),
        "latest.outcome",
        "latest.note",
        "latest.reviewer_ref",
        F.col("latest.created_at").alias("decided_at"),
        "decision_count",
        "revised",
    )


def get_latest_outcomes(decisions: DataFrame) -> DataFrame:
    """Like ``get_latest_decisions``, but return only ``outcome`` and ``decision_count`` to avoid shuffling notes."""
    latest = F.max(F.struct(*get_audit_sort_columns(decisions), "outcome"))
    return decisions.groupBy("alert_id").agg(
        latest["outcome"].alias("outcome"), F.count("*").alias("decision_count")
    )


def _with_stored_status(commands: DataFrame, alerts: DataFrame) -> DataFrame:
    referenced_alerts = filter_by_keys(alerts, "id", commands.select("alert_id"))
    return commands.join(
        referenced_alerts.selectExpr("id AS alert_id", "status AS _stored"),
        "alert_id",
        "left",
    )


def resolve_status_changes(commands: DataFrame, alerts: DataFrame) -> DataFrame:
    """Deduplicate status commands and add their ``result``, before and after statuses, and event type.

    Every transition between two statuses is allowed except closed to in_review, so a request for
    open or closed always leaves the alert in that status. The status before a command can therefore
    be derived from two preceding values, without replaying the commands sequentially.
    """
    status_commands = commands.filter(F.col("kind") == "status").drop("outcome", "note")
    target_status = F.col("target_status")
    stored_status = F.col("_stored")
    with_previous = Ordering.of(status_commands, ["alert_id"], COMMAND_ORDER).running(
        _with_stored_status(status_commands.distinct(), alerts),
        previous={
            "_last_asked": F.when(target_status.isin(*ALERT_STATUSES), target_status),
            "_last_forced": F.when(target_status.isin("open", "closed"), target_status),
        },
    )
    has_unknown_status = ~stored_status.isin(*ALERT_STATUSES) | stored_status.isNull()
    status_before = F.col("status_before")
    is_allowed = (
        ~has_unknown_status
        & (target_status != status_before)
        & ~((status_before == "closed") & (target_status == "in_review"))
    )
    is_accepted = F.col("result") == "accepted"
    return (
        with_previous.withColumn(
            "status_before",
            F.when(has_unknown_status, stored_status)
            .when(F.coalesce("_last_forced", stored_status) == "closed", "closed")
            .otherwise(F.coalesce("_last_asked", stored_status)),
        )
        .withColumn(
            "result",
            F.when(
                target_status.isNull() | ~target_status.isin(*ALERT_STATUSES),
                "invalid_status",
            )
            .when(stored_status.isNull(), "unknown_alert")
            .when(is_allowed, "accepted")
            .otherwise("refused"),
        )
        .withColumns(
            {
                "status_after": F.when(is_accepted, target_status).otherwise(
                    status_before
                ),
                "event_type": F.when(
                    is_accepted,
                    F.when(target_status == "open", "reopened").otherwise(
                        "status_changed"
                    ),
                ),
            }
        )
        .drop("_stored", "_last_asked", "_last_forced")
    )


def resolve_decisions(commands: DataFrame, alerts: DataFrame) -> DataFrame:
    """Deduplicate decision commands and add their ``result``. Decisions are allowed in any alert status."""
    decision_commands = (
        commands.filter(F.col("kind") == "decision").drop("target_status").distinct()
    )
    outcome = F.col("outcome")
    is_accepted = F.col("result") == "accepted"
    result = (
        F.when(outcome.isNull() | ~outcome.isin(*OUTCOMES), "invalid_outcome")
        .when(F.length("note") > MAX_NOTE_LENGTH, "note_too_long")
        .when(F.isnull("_stored"), "unknown_alert")
        .otherwise("accepted")
    )
    return (
        _with_stored_status(decision_commands, alerts)
        .withColumn("result", result)
        .withColumn("event_type", F.when(is_accepted, "decision_recorded"))
        .withColumn(
            "decision_id",
            F.when(is_accepted, derive_id("decision", F.col("command_id"))),
        )
        .drop("_stored")
    )


def resolve_commands(commands: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return every distinct command with its ``result``, which is ``unknown_kind`` for unsupported kinds."""
    unsupported = commands.filter(~F.col("kind").isin("status", "decision")).select(
        "command_id", "alert_id", "kind"
    )
    return (
        resolve_status_changes(commands, alerts)
        .unionByName(resolve_decisions(commands, alerts), allowMissingColumns=True)
        .unionByName(
            unsupported.distinct().withColumn("result", F.lit("unknown_kind")),
            allowMissingColumns=True,
        )
    )


def build_decision_records(resolved: DataFrame) -> DataFrame:
    return resolved.filter(F.isnotnull("decision_id")).select(
        F.col("decision_id").alias("id"),
        "alert_id",
        "outcome",
        "note",
        F.col("actor_ref").alias("reviewer_ref"),
        F.col("received_at").alias("created_at"),
        "command_id",
    )


def build_command_events(resolved: DataFrame) -> DataFrame:
    """Build one audit event for each accepted command."""
    return resolved.filter(F.col("result") == "accepted").select(
        derive_id("command", F.col("command_id")).alias("id"),
        "alert_id",
        "event_type",
        F.col("status_before").alias("from_status"),
        F.col("status_after").alias("to_status"),
        F.col("decision_id").alias("review_decision_id"),
        "actor_ref",
        F.col("received_at").alias("created_at"),
        "command_id",
    )


def get_latest_status_changes(resolved: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the alerts that have an accepted status command, with the latest one applied."""
    latest_transitions = (
        resolved.filter((F.col("kind") == "status") & (F.col("result") == "accepted"))
        .groupBy(F.col("alert_id").alias("id"))
        .agg(F.max(F.struct(*COMMAND_ORDER, "status_after")).alias("move"))
    )
    changed_alerts = alerts.join(latest_transitions, "id")
    updates = {
        "status": F.col("move.status_after"),
        "updated_at": F.col("move.received_at"),
    }
    return changed_alerts.withColumns(updates).drop("move")


def add_decision_numbers(decisions: DataFrame) -> DataFrame:
    """Return the decisions created by commands, with a sequential ``decision_number`` per alert.

    Decisions the store was seeded with are counted first, regardless of timestamp.
    """
    flagged = decisions.withColumn("_by_command", F.isnotnull("command_id"))
    ordering = Ordering.of(
        flagged, ["alert_id"], ["_by_command", *get_audit_sort_columns(decisions)]
    )
    return (
        ordering.running(flagged, total={"decision_number": F.lit(1)})
        .filter("_by_command")
        .drop("_by_command")
    )


def build_review_state(
    alerts: DataFrame, decisions: DataFrame, history: DataFrame
) -> DataFrame:
    """Return each alert's status, decision and audit event counts, and latest outcome."""
    event_counts = history.groupBy("alert_id").agg(F.count("*").alias("event_count"))
    return (
        alerts.select(F.col("id").alias("alert_id"), "status", "updated_at")
        .join(get_latest_outcomes(decisions), "alert_id", "left")
        .join(event_counts, "alert_id", "left")
        .fillna(0, ["decision_count", "event_count"])
        .selectExpr(
            "alert_id",
            "status",
            "updated_at",
            "decision_count",
            "event_count",
            "outcome AS latest_outcome",
        )
    )
