"""Rolling payment count and mean amount per account, updated as payments arrive.

Keyed streaming state would put a hot account's entire month in one state value and one task.
Instead, history is stored in Parquet segments and read by an operator that splits skewed accounts.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.feature_spec import MEAN_WINDOW_SECONDS
from riskloom.functions.clock import SECONDS_PER_DAY, MICROS_PER_SECOND
from riskloom.operators.features import history_features, lookup_history
from riskloom.schemas import MONEY, TEXT, TIME, build_struct
from riskloom.sources.files import AnyPath, Location, ManagedFolder
from riskloom.sources.store import MERGE_WIDTH
from riskloom.sources.tables import create_small_dataframe
from riskloom.streaming.batches import BatchTable, read_parquet_stream, for_each_batch

ALLOWED_LATENESS_SECONDS = 168 * 3_600

_HISTORY_SCHEMA = build_struct(id=TEXT, account_id=TEXT, event_time=TIME, amount=MONEY)


def start_account_features(
    source: AnyPath, output: BatchTable, *, drain: bool = False
) -> StreamingQuery:
    """Append one feature row per payment. Files must arrive in order of ``ingested_at``, then id."""
    payments = read_parquet_stream(output.spark, source, "stored_transactions")
    return for_each_batch(
        payments, AccountFeatures(output).add_batch, output.checkpoint, drain=drain
    )


class AccountFeatures:
    """Computes features for each micro-batch and retains the history that later batches may need.

    Payments that exceed the allowed lateness get null features but still count as history for others.
    """

    def __init__(
        self, output: BatchTable, lateness_seconds: int = ALLOWED_LATENESS_SECONDS
    ):
        self._output = output
        self._lateness = lateness_seconds * MICROS_PER_SECOND
        self._own_segments: dict[str, ManagedFolder] = {}

    def add_batch(self, payments: DataFrame, batch_id: int) -> None:
        if self._listing(batch_id).exists():
            return
        segments = self._listing(batch_id - 1).read_json() if batch_id else {}
        is_too_late = (
            F.unix_micros("ingested_at") - F.unix_micros("event_time") > self._lateness
        )
        features = lookup_history(
            payments, self._read(segments), ["ingested_at"]
        ).select(
            F.col("id").alias("transaction_id"),
            "account_id",
            is_too_late.alias("too_late"),
            *(
                F.when(~is_too_late, value).alias(name)
                for name, value in history_features().items()
            ),
        )
        self._output.append_once(features, batch_id)

        retained_segments = self._retain(payments, segments)
        self._listing(batch_id).publish_json(retained_segments)
        # Expired segments from earlier runs are recorded rather than deleted, as this run does not own them.
        if unowned_paths := sorted(
            segments.keys() - retained_segments.keys() - self._own_segments.keys()
        ):
            (
                self._output.folder / "history" / "expired" / f"{batch_id}.json"
            ).publish_json(unowned_paths)
        for path in self._own_segments.keys() - retained_segments.keys():
            self._own_segments.pop(path).remove()

    def history_after(self, batch_id: int) -> DataFrame:
        return self._read(self._listing(batch_id).read_json())

    def expired_segments(self) -> list[str]:
        """Return expired segment folders from earlier runs, which the data owner can safely delete."""
        history_folder = self._output.folder.absolute() / "history"
        manifests = (
            history_folder / "expired" / name
            for name in (history_folder / "expired").names()
        )
        return [
            path
            for manifest in manifests
            for path in manifest.read_json()
            if Location(history_folder.spark, path).exists()
        ]

    def _listing(self, batch_id: int):
        """Return the path of the batch's manifest, which maps retained segments to ingestion times and generation."""
        return self._output.folder / "history" / f"after-{batch_id}.json"

    def _read(self, paths) -> DataFrame:
        spark = self._output.spark
        return (
            spark.read.schema(_HISTORY_SCHEMA).parquet(*paths)
            if paths
            else create_small_dataframe(spark, [], _HISTORY_SCHEMA)
        )

    def _retain(
        self, payments: DataFrame, segments: dict[str, dict]
    ) -> dict[str, dict]:
        max_ingested_at = payments.agg(F.unix_micros(F.max("ingested_at"))).first()[0]
        if max_ingested_at is None:
            return segments
        retention_cutoff = (
            max_ingested_at - self._lateness - MEAN_WINDOW_SECONDS * MICROS_PER_SECOND
        )
        segment_start = max_ingested_at
        retained_segments = {
            path: metadata
            for path, metadata in segments.items()
            if metadata["last"] >= retention_cutoff
        }
        # Compact small segments into the new one, but only those from the last day, so they still expire on time.
        recent_paths = [
            path
            for path, metadata in retained_segments.items()
            if metadata["first"] > max_ingested_at - SECONDS_PER_DAY * MICROS_PER_SECOND
        ]
        for generation in count():
            merge_paths = [
                path
                for path in recent_paths
                if segments[path]["generation"] == generation
            ]
            if len(merge_paths) + 1 < MERGE_WIDTH:
                break
            segment_start = min(
                segment_start,
                *(retained_segments.pop(path)["first"] for path in merge_paths),
            )
        # Future-dated payments can still be needed when their segment expires, so carry them into the new one.
        history_df = payments.select(*_HISTORY_SCHEMA.names).union(
            self._read(segments.keys() - retained_segments.keys())
        )
        segment = ManagedFolder(self._output.folder.absolute() / "history", "segment")
        self._own_segments[str(segment)] = segment
        history_df.filter(
            F.col("event_time") >= F.timestamp_micros(F.lit(retention_cutoff))
        ).write.parquet(str(segment), "append")
        return retained_segments | {
            str(segment): {
                "first": segment_start,
                "last": max_ingested_at,
                "generation": generation,
            }
        }
