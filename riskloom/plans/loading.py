"""Load a copy of the operational database into a store, rejecting rows that violate its constraints.

Tables copied sequentially from a live database can be inconsistent with each other. Each table is
validated after its parent tables, so rejecting a row cascades to all rows that depend on it.
"""

from collections.abc import Mapping
from functools import partial, reduce
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.operators.audit import FOREIGN_KEYS, UNIQUE_COLUMNS
from riskloom.operators.skew import join_aggregate
from riskloom.sources.files import AnyPath, Location
from riskloom.sources.scratch import materialize, scratch_scope
from riskloom.sources.store import Store, partition_for_write
from riskloom.sources.tables import read_table

_LOADED_FROM = "loaded_from"
# Timestamp column used to order duplicates, for tables that do not use created_at.
_RECORDED_AT = {"stored_transactions": "ingested_at", "fraud_scores": "scored_at"}


def load_store(store: Store, source: AnyPath) -> None:
    """Load a folder of tables into an empty store, writing rejected rows in full to ``rejected_rows``.

    All tables are written in one commit, so an interrupted load leaves no orphaned rows. Reloading the
    same folder is a no-op. Timestamps without a time zone are read as UTC. Payments are partitioned by
    event time, so that ingestion and dashboards read only the weeks they need.
    """
    source = str(Location(store.spark, source).absolute())
    if store.progress.get(_LOADED_FROM) == source:
        return
    if store.version:
        raise ValueError(f"The store in {store.folder} is not empty")

    sorter = TopologicalSorter(
        {name: _get_foreign_keys(name).values() for name in UNIQUE_COLUMNS}
    )
    sorter.prepare()
    validated: dict[str, DataFrame] = {}
    with scratch_scope():
        while ready := sorter.get_ready():
            tasks = (
                partial(
                    _validate_rows,
                    name,
                    read_table(store.spark, source, name),
                    validated,
                )
                for name in ready
            )
            validated |= zip(ready, run_concurrently(store.spark, tasks))
            sorter.done(*ready)
        accepted = {
            name: df.filter(F.isnull("fault")) for name, df in validated.items()
        }
        accepted["stored_transactions"] = partition_for_write(
            "stored_transactions", accepted["stored_transactions"]
        )
        rejected = (_select_rejected_rows(name, df) for name, df in validated.items())
        quarantine = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), rejected
        )
        store.commit(
            replace=accepted | {"rejected_rows": quarantine},
            progress={_LOADED_FROM: source},
        )


def load_report(store: Store) -> DataFrame:
    """Return each stored or rejected row's ``table_name`` and ``id``, with any ``rejection`` and ``column_name``."""
    stored = (
        store.read(name).select(F.lit(name), "id", F.lit(None), F.lit(None))
        for name in UNIQUE_COLUMNS
    )
    rejected = store.read("rejected_rows").select(
        "table_name", "id", "rejection", "column_name"
    )
    return reduce(DataFrame.union, stored, rejected)


def _get_foreign_keys(name: str) -> dict[str, str]:
    return {
        column: parent
        for (table, column), parent in FOREIGN_KEYS.items()
        if table == name
    }


def _first_violation(reason: str, conditions: Mapping[str, Column]) -> Column:
    """Return the existing ``fault`` if set, otherwise ``reason`` with the first column whose condition is true."""
    violations = (
        F.when(
            condition,
            F.struct(
                F.lit(reason).alias("rejection"), F.lit(column).alias("column_name")
            ),
        )
        for column, condition in conditions.items()
    )
    return F.coalesce("fault", *violations)


def _validate_rows(
    name: str, table: DataFrame, judged: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each row's first constraint violation as ``fault``, given the validated parent tables in ``judged``."""
    df = table.withColumn(
        "fault", F.lit(None).cast("struct<rejection: string, column_name: string>")
    )
    foreign_keys = _get_foreign_keys(name)
    for column, parent in foreign_keys.items():
        parent_accepted = F.bool_or(F.isnull("fault")).alias(f"_{column}")
        df = join_aggregate(
            df,
            judged[parent].groupBy(F.col("id").alias(column)).agg(parent_accepted),
            column,
        )
    parent_missing = {
        column: F.isnotnull(column) & F.isnull(f"_{column}") for column in foreign_keys
    }
    parent_rejected = {column: ~F.col(f"_{column}") for column in foreign_keys}
    df = df.withColumn("fault", _first_violation("missing_parent", parent_missing))
    df = df.withColumn("fault", _first_violation("rejected_parent", parent_rejected))

    # The serial number is only a tiebreaker for rows with the same timestamp and id.
    sort_key = F.struct(
        _RECORDED_AT.get(name, "created_at"),
        "id",
        F.monotonically_increasing_id().alias("serial"),
    )
    df = fk_checked = materialize(
        df.select(*table.columns, "fault", sort_key.alias("_place"))
    )
    for column in UNIQUE_COLUMNS[name]:
        grouped = fk_checked.filter(F.isnull("fault")).groupBy(column)
        duplicates = grouped.agg(
            F.min("_place").alias("_first"), F.count("*").alias("_holders")
        ).filter("_holders > 1")
        df = join_aggregate(df, materialize(duplicates), column)
        df = df.withColumn(
            "fault",
            _first_violation("duplicate", {column: F.col("_place") > F.col("_first")}),
        )
        df = df.drop("_first", "_holders")

    if name == "model_versions":
        is_active = F.col("status") == "active"
        max_active_version = (
            df.filter(is_active & F.isnull("fault")).agg(F.max("version")).first()[0]
        )
        superseded = {"status": is_active & (F.col("version") < max_active_version)}
        df = df.withColumn("fault", _first_violation("second_active", superseded))
    return df.drop("_place")


def _select_rejected_rows(name: str, judged: DataFrame) -> DataFrame:
    row_struct = F.struct(*judged.drop("fault").columns).alias(name)
    return judged.filter(F.isnotnull("fault")).select(
        F.lit(name).alias("table_name"), "id", "fault.*", row_struct
    )
