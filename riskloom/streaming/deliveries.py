"""Streaming validation of payment lines from incoming delivery files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from riskloom.concurrency import run_concurrently
from riskloom.functions.clock import utc_date
from riskloom.operators.quality import (
    assign_quarantine_reasons,
    filter_references_for_batch,
)
from riskloom.operators.skew import join_aggregate, lookup_by_keys
from riskloom.schemas import COUNT, TEXT, TRANSACTION, build_struct
from riskloom.sources.deliveries import scan_transaction_lines
from riskloom.sources.files import AnyPath, Location
from riskloom.sources.scratch import materialize
from riskloom.sources.store import Store
from riskloom.streaming.batches import read_parquet_stream, for_each_batch

# Output table name -> (schema, partition columns).
_TABLES = {
    "valid": (
        build_struct(TRANSACTION, line_id=COUNT, event_date=DateType(), batch=COUNT),
        ["event_date", "batch"],
    ),
    "quarantine": (
        build_struct(
            TRANSACTION, line_id=COUNT, line=TEXT, quarantine_reason=TEXT, batch=COUNT
        ),
        ["batch"],
    ),
}
_ROUTED_BATCH = "routed_batch"


class DeliveryRouter:
    """Routes lines to ``valid`` or ``quarantine``. Deduplication keeps an id's first occurrence, even if invalid.

    A replayed batch overwrites its own partitions, so routing is idempotent.
    The first line for each id is retained indefinitely in the ``claims`` store, which compacts small folders.
    """

    def __init__(self, spark: SparkSession, folder: AnyPath):
        self.spark = spark
        self.folder = Location(spark, folder)

    def start(
        self, store: Store, source: AnyPath, *, drain: bool = False
    ) -> StreamingQuery:
        """Start routing, using accounts and merchants from the store. Files must arrive in ``line_id`` order."""
        return for_each_batch(
            read_parquet_stream(self.spark, source, "snapshot_lines"),
            lambda lines, batch_id: self.route(
                lines, batch_id, *store.latest().read_all("accounts", "merchants")
            ),
            self.folder / "checkpoint",
            drain=drain,
        )

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(_TABLES[table][0]).parquet(
            str((self.folder / table).make_folder())
        )

    def route(
        self, lines: DataFrame, batch_id: int, accounts: DataFrame, merchants: DataFrame
    ) -> None:
        dedup_store = Store(self.spark, self.folder / "claims")
        if batch_id <= dedup_store.progress.get(_ROUTED_BATCH, -1):
            return
        parsed = materialize(scan_transaction_lines(lines))
        previously_seen = lookup_by_keys(
            dedup_store.read("first_lines"), "id", parsed.select("id")
        )
        occurrences = parsed.select("id", "line_id").union(previously_seen)
        first_lines = occurrences.groupBy("id").agg(
            F.min("line_id").alias("first_line")
        )
        flagged = join_aggregate(parsed, first_lines, "id").withColumn(
            "is_duplicate", F.expr("line_id > first_line")
        )
        reason = F.col("quarantine_reason")
        validated = materialize(
            assign_quarantine_reasons(
                flagged, *filter_references_for_batch(parsed, accounts, merchants)
            ).withColumns(
                {
                    "quarantine_reason": F.when(
                        F.col("corrupt"), "corrupt_line"
                    ).otherwise(reason),
                    "event_date": utc_date("event_time"),
                    "batch": F.lit(batch_id),
                }
            )
        )
        run_concurrently(
            self.spark,
            [
                lambda: self._write(
                    "valid",
                    validated.filter(reason.isNull()).hint("rebalance", "event_date"),
                ),
                lambda: self._write("quarantine", validated.filter(reason.isNotNull())),
            ],
        )
        dedup_store.commit(
            append={"first_lines": validated.filter("line_id = first_line")},
            progress={_ROUTED_BATCH: batch_id},
        )

    def _write(self, table: str, df: DataFrame) -> None:
        schema, partition_columns = _TABLES[table]
        writer = df.select(*schema.names).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(str(self.folder / table), "overwrite", partition_columns)
