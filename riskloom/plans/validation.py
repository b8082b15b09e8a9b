"""Data validation jobs: quarantine raw payments, replay the quarantine, and audit the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.audit import (
    UNIQUE_COLUMNS,
    find_integrity_violations,
    count_violations,
)
from riskloom.operators.quality import (
    REFERENCE_REASONS,
    quality_rules,
    recheck_quarantine,
)
from riskloom.schemas import TRANSACTION_COLUMNS
from riskloom.sources.files import AnyPath
from riskloom.sources.scratch import materialize, scratch_scope
from riskloom.sources.store import Store


def validate_history(store: Store) -> None:
    """Revalidate the raw transactions and overwrite ``valid_transactions`` and ``quarantine``."""
    validated = quality_rules(
        *store.read_all("raw_transactions", "accounts", "merchants")
    )
    target_table = F.when(
        F.isnull("quarantine_reason"), "valid_transactions"
    ).otherwise("quarantine")
    df = validated.select(*TRANSACTION_COLUMNS, "quarantine_reason")
    store.replace_routed(df, target_table, ["valid_transactions", "quarantine"])


def replay_quarantine(store: Store) -> DataFrame:
    """Release quarantined rows whose account and merchant now exist, and return all rechecked rows.

    Rows move from ``quarantine`` to ``valid_transactions`` in one commit, so each is released exactly once.
    """
    quarantine, accounts, merchants = store.read_all(
        "quarantine", "accounts", "merchants"
    )
    rechecked = materialize(recheck_quarantine(quarantine, accounts, merchants))
    still_quarantined = rechecked.filter(~F.col("released")).select(
        *TRANSACTION_COLUMNS, "new_reason"
    )
    non_replayable = quarantine.filter(
        ~F.col("quarantine_reason").isin(*REFERENCE_REASONS)
    )
    store.commit(
        append={"valid_transactions": rechecked.filter("released")},
        replace={"quarantine": non_replayable.union(still_quarantined)},
    )
    return rechecked


def audit_store(store: Store, output: AnyPath) -> DataFrame:
    """Write the ids of rows that violate a constraint to ``output/violations`` and return counts by rule."""
    path = f"{output}/violations"
    with scratch_scope():
        violations = find_integrity_violations(
            {name: store.read(name) for name in UNIQUE_COLUMNS}
        )
        violations.write.parquet(path, "overwrite")
    return count_violations(store.spark.read.schema(violations.schema).parquet(path))
