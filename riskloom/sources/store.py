"""Parquet-backed operational tables with atomic multi-table commits.

A job writes its rows to new folders and then publishes one versioned manifest that lists the
folders of every table. Readers follow the latest manifest, so they never see a partial commit,
and an interrupted job leaves only unreferenced folders. Files are immutable.
"""

import random
import time
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from functools import partial, reduce
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.operators.skew import join_aggregate, lookup_by_keys
from riskloom.schemas import STORE_TABLES
from riskloom.sources.files import AnyPath, Location
from riskloom.sources.tables import create_small_dataframe

Changes = Mapping[str, DataFrame]

# Number of same-generation folders compacted into one, to keep each table's folder list short.
MERGE_WIDTH = 16
_FIRST_PAUSE_SECONDS, _MAX_DOUBLINGS = 0.1, 8
# Randomly distributed keys that small batches use for point lookups. Files are sorted by the first
# key and have a Bloom filter for each, so a ``KeyFilter`` reads little more than their footers.
_LOOKUP_KEYS = {
    "stored_transactions": ("id",),
    "fraud_scores": ("transaction_id",),
    "alerts": ("id", "fraud_score_id"),
    "request_results": ("transaction_id",),
    "first_lines": ("id",),
}
# Columns used for range scans. The id is a secondary key so that a skewed timestamp can span files.
_RANGE_KEYS = {
    "stored_transactions": ("event_time", "id"),
    "request_results": ("request_id",),
    "command_results": ("command_id",),
}


def partition_for_write(name: str, rows: DataFrame) -> DataFrame:
    """Repartition for evenly sized files, using the table's range keys, if any, to enable data skipping."""
    range_keys = _RANGE_KEYS.get(name)
    return (
        rows.repartitionByRange(*range_keys) if range_keys else rows.hint("rebalance")
    )


def _single_folder_entries(path: AnyPath) -> list[dict]:
    """Return manifest entries for a single-folder table. The folder has no generation and is never merged."""
    return [{"path": str(path), "upsert": False, "generation": None}]


class CommitConflict(RuntimeError):
    """Another job committed to the store after this one read it."""


class DuplicateScoreError(ValueError):
    """A commit would give a payment more than one score."""


class Store:
    """A snapshot of the tables at one version, advanced by ``commit`` and ``refresh``.

    If another writer commits first, ``commit`` fails and changes nothing; the job can be retried.
    """

    def __init__(self, spark: SparkSession, folder: AnyPath):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.refresh()

    @classmethod
    def create(
        cls, spark: SparkSession, folder: AnyPath, tables_folder: AnyPath
    ) -> "Store":
        """Open a store, initializing it from the ``NAME.parquet`` tables in ``tables_folder`` if it is new.

        The source tables are referenced in place and are never copied or modified.
        """
        store = cls(spark, folder)
        source = Location(spark, tables_folder).absolute()
        if not store.version:
            file_names = source.names()
            tables = {
                name: _single_folder_entries(source / f"{name}.parquet")
                for name in STORE_TABLES
                if f"{name}.parquet" in file_names
            }
            store._publish(tables, {})
        return store

    def refresh(self) -> "Store":
        """Load the latest published version."""
        manifests = (self.folder / "manifests").names()
        state = (
            (self.folder / "manifests" / manifests[-1]).read_json() if manifests else {}
        )
        self.version: int = state.get("version", 0)
        self.progress: dict[str, Any] = state.get("progress", {})
        self._tables: dict[str, list[dict]] = state.get("tables", {})
        return self

    def latest(self) -> "Store":
        """Return an independent snapshot of the latest version, for use by a concurrent job."""
        return Store(self.spark, self.folder)

    def run_on_latest(self, job: Callable[..., None], *args: object) -> None:
        """Run ``job(store, *args)``, retrying commit conflicts with exponential backoff and jitter."""
        for attempt in count():
            with suppress(CommitConflict):
                return job(self.latest(), *args)
            time.sleep(
                random.random()
                * _FIRST_PAUSE_SECONDS
                * 2 ** min(attempt, _MAX_DOUBLINGS)
            )

    def read(self, name: str) -> DataFrame:
        return self._read_parts(name, self._tables.get(name, []))

    def read_all(self, *names: str) -> list[DataFrame]:
        return [self.read(name) for name in names]

    def written_since(self, name: str, version: int) -> list[DataFrame] | None:
        """Return one DataFrame per folder written after ``version``, or None if the table was replaced.

        The result may include older rows if folders have been merged since that version.
        """
        previous_parts = self._manifest(version).read_json()["tables"].get(name, [])
        current_parts = self._tables.get(name, [])
        new_parts = [part for part in current_parts if part not in previous_parts]
        if any(part["generation"] is None for part in new_parts):
            return None
        return [
            self.spark.read.schema(STORE_TABLES[name]).parquet(part["path"])
            for part in new_parts
        ]

    def compact(self) -> None:
        """Rewrite tables with their upserts applied, so readers no longer have to merge on read."""
        upserted_tables = [
            name
            for name, parts in self._tables.items()
            if any(part["upsert"] for part in parts)
        ]
        if upserted_tables:
            self.commit(
                replace={
                    name: partition_for_write(name, self.read(name))
                    for name in upserted_tables
                }
            )

    def commit(
        self,
        append: Changes | None = None,
        upsert: Changes | None = None,
        replace: Changes | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically append rows, upsert rows by key, replace tables and record progress.

        The whole commit is rejected if appended or upserted scores would give a payment more than one score.
        """
        append, upsert, replace = append or {}, upsert or {}, replace or {}
        changes = {**append, **upsert, **replace}
        if len(changes) != len(append) + len(upsert) + len(replace):
            raise ValueError("A commit can change each table in one way only")

        def write_table(name: str) -> str:
            path = self._write(name, changes[name])
            if name == "fraud_scores" and name not in replace:
                self._require_first_scores(path, name in upsert)
            return path

        paths = run_concurrently(
            self.spark, (partial(write_table, name) for name in changes)
        )
        tables = dict(self._tables)
        for name, path in zip(changes, paths):
            parts = [
                *tables.get(name, []),
                {"path": path, "upsert": name in upsert, "generation": 0},
            ]
            tables[name] = (
                _single_folder_entries(path)
                if name in replace
                else self._merge_recent(name, parts)
            )
        self._publish(tables, self.progress | dict(progress or {}))

    def replace_routed(
        self, rows: DataFrame, target_table: Column, names: Sequence[str]
    ) -> None:
        """Replace the named tables in one pass, routing each row by its ``target_table`` value."""
        folder = self.folder.absolute() / "routed" / uuid4().hex
        rows.withColumn("table", target_table).write.parquet(
            str(folder), partitionBy="table"
        )
        tables = {
            name: _single_folder_entries((folder / f"table={name}").make_folder())
            for name in names
        }
        self._publish(self._tables | tables, self.progress)

    def _require_first_scores(self, path: str, is_upsert: bool) -> None:
        staged_df = self.spark.read.schema("id string, transaction_id string").parquet(
            path
        )
        existing_df = lookup_by_keys(
            self.read("fraud_scores").select(*staged_df.columns),
            "transaction_id",
            staged_df.drop("id"),
        )
        if is_upsert:
            existing_df = existing_df.join(staged_df, "id", "left_anti")
        if (
            duplicate := staged_df.union(existing_df)
            .groupBy("transaction_id")
            .count()
            .filter("count > 1")
            .first()
        ):
            raise DuplicateScoreError(
                f"Payment {duplicate.transaction_id} would have more than one score"
            )

    def _manifest(self, version: int) -> Location:
        return self.folder / "manifests" / f"{version:012d}.json"

    def _publish(self, tables: dict, progress: dict) -> None:
        state = {"version": self.version + 1, "tables": tables, "progress": progress}
        try:
            self._manifest(state["version"]).publish_json(state)
        except FileExistsError as error:
            raise CommitConflict(
                f"Version {state['version']} of {self.folder} already exists"
            ) from error
        self.version, self._tables, self.progress = state["version"], tables, progress

    def _write(self, name: str, rows: DataFrame) -> str:
        path = str(self.folder.absolute() / name / uuid4().hex)
        columns = (
            (F.col(field.name) if field.name in rows.columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in STORE_TABLES[name]
        )
        rows, options = rows.select(*columns), {}
        if lookup_keys := _LOOKUP_KEYS.get(name):
            rows = rows.sortWithinPartitions(lookup_keys[0])
            options = {
                f"parquet.bloom.filter.enabled#{key}": True for key in lookup_keys
            }
            options["parquet.bloom.filter.adaptive.enabled"] = True
        rows.write.options(**options).parquet(path)
        return path

    def _merge_recent(self, name: str, parts: list[dict]) -> list[dict]:
        recent_parts = parts[-MERGE_WIDTH:]
        if (
            len(recent_parts) < MERGE_WIDTH
            or len({part["generation"] for part in recent_parts}) > 1
        ):
            return parts
        merged_part = {
            "path": self._write(
                name, partition_for_write(name, self._read_parts(name, recent_parts))
            ),
            "upsert": any(part["upsert"] for part in recent_parts),
            "generation": recent_parts[0]["generation"] + 1,
        }
        return self._merge_recent(name, [*parts[:-MERGE_WIDTH], merged_part])

    def _read_parts(self, name: str, parts: list[dict]) -> DataFrame:
        schema = STORE_TABLES[name]
        read_parquet = self.spark.read.schema(schema).parquet
        base_paths = [part["path"] for part in parts if not part["upsert"]]
        base_df = (
            read_parquet(*base_paths)
            if base_paths
            else create_small_dataframe(self.spark, [], schema)
        )
        upsert_dfs = [
            read_parquet(part["path"]).withColumn("_at", F.lit(index))
            for index, part in enumerate(parts)
            if part["upsert"]
        ]
        if not upsert_dfs:
            return base_df
        key = schema.names[0]
        updates_df = reduce(DataFrame.unionByName, upsert_dfs)
        recency_rank = F.row_number().over(
            Window.partitionBy(key).orderBy(F.desc("_at"))
        )
        latest_df = (
            updates_df.withColumn("_rank", recency_rank)
            .filter(F.col("_rank") == 1)
            .drop("_at", "_rank")
        )
        return join_aggregate(
            base_df, updates_df.select(key), key, "left_anti"
        ).unionByName(latest_df)
