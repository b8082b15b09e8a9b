"""Audit trail queries and integrity checks for the operational tables."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.totals import sum_columns
from riskloom.operators.reviews import get_audit_sort_columns
from riskloom.operators.skew import Ordering, join_aggregate
from riskloom.schemas import TEXT, build_struct
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import create_small_dataframe

# Columns with a unique constraint, by table.
UNIQUE_COLUMNS = {
    "accounts": ("id", "external_ref"),
    "merchants": ("id", "external_ref"),
    "stored_transactions": ("id",),
    "model_versions": ("id", "version"),
    "fraud_scores": ("id", "transaction_id"),
    "alerts": ("id", "fraud_score_id"),
    "review_decisions": ("id",),
    "alert_history": ("id",),
}
# Maps each (table, foreign key column) to the table it references.
FOREIGN_KEYS = {
    ("stored_transactions", "account_id"): "accounts",
    ("stored_transactions", "merchant_id"): "merchants",
    ("fraud_scores", "transaction_id"): "stored_transactions",
    ("fraud_scores", "model_version_id"): "model_versions",
    ("alerts", "fraud_score_id"): "fraud_scores",
    ("review_decisions", "alert_id"): "alerts",
    ("alert_history", "alert_id"): "alerts",
    ("alert_history", "review_decision_id"): "review_decisions",
}
_UNIQUE_CONSTRAINTS = [
    (table, column) for table, columns in UNIQUE_COLUMNS.items() for column in columns
]
_NOT_NULL_CONSTRAINTS = sorted(
    {*_UNIQUE_CONSTRAINTS, *FOREIGN_KEYS} - {("alert_history", "review_decision_id")}
)
_INTEGRITY_CHECKS = [
    *((*constraint, "unique") for constraint in _UNIQUE_CONSTRAINTS),
    *((*constraint, "reference") for constraint in FOREIGN_KEYS),
    *((*constraint, "not_null") for constraint in _NOT_NULL_CONSTRAINTS),
    ("model_versions", "status", "one_active"),
]
_CHECK_SCHEMA = build_struct(table_name=TEXT, column_name=TEXT, rule=TEXT)


def build_audit_timeline(history: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return each event with its position in the alert's audit trail, resulting status and review decision."""
    numbered = Ordering.of(
        history, ["alert_id"], get_audit_sort_columns(history)
    ).running(
        history,
        total={"position": F.lit(1)},
        previous={"status_before": F.col("to_status")},
    )
    events = numbered.select(
        F.col("id").alias("event_id"),
        "alert_id",
        "position",
        "event_type",
        "actor_ref",
        "created_at",
        F.coalesce("to_status", "status_before").alias("status_after"),
        # Most events have no decision. Fall back to the event ID to avoid skew from null join keys.
        F.coalesce("review_decision_id", "id").alias("_decision"),
        F.isnotnull("review_decision_id").alias("_names_one"),
    )
    joined = events.join(
        decisions.select(F.col("id").alias("_decision"), "outcome", "note"),
        "_decision",
        "left",
    )
    decision_columns = {
        name: F.when(F.col("_names_one"), F.col(name)) for name in ("outcome", "note")
    }
    return joined.withColumns(decision_columns).drop("_decision", "_names_one")


def audit_alert_history(
    alerts: DataFrame, history: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Count missing audit events and status inconsistencies per alert and ``problem``."""
    sort_columns = get_audit_sort_columns(history)
    to_status = F.col("to_status")
    transitions = Ordering.of(history, ["alert_id"], sort_columns).running(
        history, previous={"status_before": to_status}
    )
    breaks_chain = (
        to_status.isNotNull()
        & F.isnotnull("status_before")
        & ~F.equal_null("from_status", "status_before")
    )
    history_summary = transitions.groupBy("alert_id").agg(
        F.bool_or(F.col("event_type") == "created").alias("was_created"),
        F.count_if(breaks_chain).alias("broken_chain"),
        F.max_by(
            to_status, F.when(to_status.isNotNull(), F.struct(*sort_columns))
        ).alias("last_status"),
    )
    logged_decisions = (
        history.select("alert_id", F.col("review_decision_id").alias("id"))
        .dropna()
        .distinct()
    )
    unlogged_counts = (
        decisions.join(logged_decisions, ["alert_id", "id"], "left_anti")
        .groupBy("alert_id")
        .count()
    )
    findings = (
        alerts.select(F.col("id").alias("alert_id"), "status")
        .join(history_summary, "alert_id", "left")
        .join(unlogged_counts, "alert_id", "left")
        .select(
            "alert_id",
            F.when(F.col("was_created"), 0)
            .otherwise(1)
            .cast("long")
            .alias("missing_created"),
            "broken_chain",
            (F.col("status") != F.col("last_status"))
            .cast("long")
            .alias("status_mismatch"),
            F.col("count").alias("unlogged_decision"),
        )
    )
    return findings.unpivot("alert_id", None, "problem", "occurrences").filter(
        F.col("occurrences") > 0
    )


def find_integrity_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_id`` and number of ``violations`` for every row that violates a constraint."""

    def select_check_values(table: str, column: str, rule: str) -> DataFrame:
        check_columns = (
            F.lit(value).alias(name)
            for name, value in zip(_CHECK_SCHEMA.names, (table, column, rule))
        )
        return tables[table].select(
            *check_columns, F.col("id").alias("row_id"), F.col(column).alias("value")
        )

    def find_orphaned_rows(table: str, column: str) -> DataFrame:
        parent_keys = tables[FOREIGN_KEYS[table, column]].select(
            F.col("id").alias("value")
        )
        return (
            select_check_values(table, column, "reference")
            .dropna(subset="value")
            .join(parent_keys, "value", "left_anti")
        )

    null_violations = (
        select_check_values(*constraint, "not_null").filter(F.isnull("value"))
        for constraint in _NOT_NULL_CONSTRAINTS
    )
    row_violations = _union_by_name(
        [
            *null_violations,
            *(find_orphaned_rows(*constraint) for constraint in FOREIGN_KEYS),
        ]
    )
    active_models = select_check_values(
        "model_versions", "status", "one_active"
    ).filter(F.col("value") == "active")
    expected_unique = _union_by_name(
        [
            active_models,
            *(
                select_check_values(*constraint, "unique").dropna(subset="value")
                for constraint in _UNIQUE_CONSTRAINTS
            ),
        ]
    )
    return row_violations.select(
        *_CHECK_SCHEMA.names, "row_id", F.lit(1).alias("violations")
    ).unionByName(_find_duplicates(expected_unique))


def _find_duplicates(check_values: DataFrame) -> DataFrame:
    """Count duplicates per row ID, excluding each value's first occurrence (the one with the lowest ID)."""
    keyed = check_values.select(
        F.struct(*_CHECK_SCHEMA.names, "value").alias("key"), "row_id"
    )
    duplicate_keys = materialize(
        keyed.groupBy("key").count().filter(F.col("count") > 1).select("key")
    )
    row_counts = (
        join_aggregate(keyed, duplicate_keys, "key", "inner")
        .groupBy("key", "row_id")
        .count()
    )
    first_ids = row_counts.groupBy("key").agg(F.min("row_id").alias("first_id"))
    duplicate_count = F.col("count") - F.equal_null("row_id", "first_id").cast("long")
    violation_counts = join_aggregate(row_counts, first_ids, "key").select(
        "key.*", "row_id", duplicate_count.alias("violations")
    )
    return violation_counts.filter(F.col("violations") > 0).drop("value")


def count_violations(violations: DataFrame) -> DataFrame:
    """Count violations per integrity check, including checks with no violations."""
    checks = create_small_dataframe(
        violations.sparkSession,
        (dict(zip(_CHECK_SCHEMA.names, check)) for check in _INTEGRITY_CHECKS),
        _CHECK_SCHEMA,
    )
    all_checks = violations.unionByName(checks, allowMissingColumns=True)
    return all_checks.groupBy(*_CHECK_SCHEMA.names).agg(*sum_columns(["violations"]))


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
