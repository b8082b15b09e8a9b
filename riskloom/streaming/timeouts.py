"""Detect scoring timeouts by correlating the payment and score streams.

A payment stays pending until the score watermark passes its deadline. An idle stream would stall the
watermark, so producers can send a heartbeat to advance it for both streams. A stream-stream join
would drop rows behind its watermark; here, late payments are checked against the stored scores.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.clock import MICROS_PER_SECOND, to_epoch_micros
from riskloom.operators.monitoring import LATENCY_SLO_SECONDS
from riskloom.schemas import COUNT, TABLES, TEXT, TIME, build_struct
from riskloom.sources.files import AnyPath, Location, ManagedFolder
from riskloom.sources.scratch import materialize
from riskloom.streaming.batches import BatchTable, read_parquet_stream, for_each_batch

_EVENT_SCHEMA = build_struct(
    kind=TEXT, transaction_id=TEXT, account_id=TEXT, micros=COUNT
)
_TIMEOUT_MICROS = LATENCY_SLO_SECONDS * MICROS_PER_SECOND
_MIN_TIMESTAMP_MICROS = -(2**62)


def _to_score_events(scores: DataFrame) -> DataFrame:
    return scores.selectExpr(
        "'score'", "transaction_id", "string(null)", "unix_micros(scored_at)"
    ).toDF(*_EVENT_SCHEMA.names)


class TimeoutMonitor:
    """Flags timed-out payments. Its folder holds the output, ``heartbeats``, pending rows and a checkpoint.

    ``watermark_delay`` is how far a row may lag behind the latest event in its stream. Later payments are
    still evaluated. A later score may arrive after its payment was flagged and does not retract the flag.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: AnyPath,
        watermark_delay: timedelta = timedelta(minutes=1),
    ):
        self.spark = spark
        self.folder = Location(spark, folder)
        self._output = BatchTable(spark, folder)
        self._disorder = watermark_delay // timedelta(microseconds=1)
        self._own_waiting: ManagedFolder | None = None

    def start(
        self, payments_path: AnyPath, scores_path: AnyPath, *, drain: bool = False
    ) -> StreamingQuery:
        heartbeats_path = (self.folder / "heartbeats").make_folder()
        # A heartbeat must not be processed before the files it covers, so poll its source first and read backlogs in full.
        payment_events = read_parquet_stream(
            self.spark, payments_path, "stored_transactions", whole_backlog=True
        ).selectExpr(
            "if(failure_code IS NULL, 'payment', 'failure')",
            "id",
            "account_id",
            "unix_micros(ingested_at)",
        )
        heartbeats = self.spark.readStream.schema(
            build_struct(complete_until=TIME)
        ).json(str(heartbeats_path))
        score_events = _to_score_events(
            read_parquet_stream(
                self.spark, scores_path, "fraud_scores", whole_backlog=True
            )
        )
        events = heartbeats.selectExpr(
            "'heartbeat'", "string(null)", "string(null)", "unix_micros(complete_until)"
        )
        events = (
            events.toDF(*_EVENT_SCHEMA.names).union(payment_events).union(score_events)
        )
        return for_each_batch(
            events,
            lambda *args: self._settle(*args, scores_path),
            self._output.checkpoint,
            drain=drain,
        )

    def _state(self, batch_id: int) -> Location:
        """Return the path of the post-batch state file, which records both watermarks and the pending rows folder."""
        return self.folder / "state" / f"after-{batch_id}.json"

    def _settle(self, events: DataFrame, batch_id: int, scores_path: AnyPath) -> None:
        if self._state(batch_id).exists():
            return
        spark = events.sparkSession
        kind = F.col("kind")
        event_micros = F.col("micros")
        prev_state = (
            self._state(batch_id - 1).read_json()
            if batch_id
            else {"payments": _MIN_TIMESTAMP_MICROS, "scores": _MIN_TIMESTAMP_MICROS}
        )
        late_micros = F.when(
            (kind == "payment") & (event_micros < prev_state["payments"]), event_micros
        )
        watermark = F.when(kind == "heartbeat", event_micros + 1).otherwise(
            event_micros - self._disorder
        )
        stream_filters = {
            "payments": kind != "score",
            "scores": kind.isin("score", "heartbeat"),
        }
        time_bounds = events.agg(
            *(
                F.greatest(
                    F.max(F.when(in_stream, watermark)), F.lit(prev_state[name])
                ).alias(name)
                for name, in_stream in stream_filters.items()
            ),
            F.min(late_micros).alias("late_from"),
            (F.max(late_micros) + _TIMEOUT_MICROS).alias("late_until"),
        ).first()

        if batch_id:
            events = events.union(
                spark.read.schema(_EVENT_SCHEMA).parquet(
                    str(self.folder / "state" / prev_state["waiting"])
                )
            )
        score_events = events.filter(kind == "score")
        if time_bounds.late_from is not None:
            stored_scores = spark.read.schema(TABLES["fraud_scores"]).parquet(
                str(scores_path), recursiveFileLookup=True
            )
            late_range = (
                F.timestamp_micros(F.lit(micros))
                for micros in (time_bounds.late_from, time_bounds.late_until)
            )
            score_events = score_events.union(
                _to_score_events(
                    stored_scores.filter(F.col("scored_at").between(*late_range))
                )
            )
        scored_in_time = F.expr(
            f"answered_id = transaction_id AND answered_at - micros BETWEEN 0 AND {_TIMEOUT_MICROS}"
        )
        score_events = score_events.selectExpr(
            "transaction_id AS answered_id", "micros AS answered_at"
        )
        unmatched_payments = materialize(
            events.filter(kind == "payment").join(
                score_events, scored_in_time, "left_anti"
            )
        )

        is_overdue = event_micros + _TIMEOUT_MICROS < time_bounds.scores
        timed_out = unmatched_payments.filter(is_overdue).withColumn(
            "ingested_at", F.timestamp_micros(event_micros)
        )
        self._output.append_once(
            timed_out.select("transaction_id", "account_id", "ingested_at"), batch_id
        )

        pending_folder = ManagedFolder(self.folder / "state", "waiting")
        early_scores = events.filter(
            (kind == "score") & (event_micros >= time_bounds.payments)
        )
        unmatched_payments.filter(~is_overdue).union(early_scores).write.parquet(
            str(pending_folder), "append"
        )
        self._state(batch_id).publish_json(
            {
                "payments": time_bounds.payments,
                "scores": time_bounds.scores,
                "waiting": pending_folder.name,
            }
        )
        if self._own_waiting:
            self._own_waiting.remove()
        self._own_waiting = pending_folder

    def heartbeat(self, complete_until: datetime) -> None:
        """Signal that all payments and scores up to ``complete_until`` have arrived."""
        heartbeat_path = (
            self.folder / "heartbeats" / f"{to_epoch_micros(complete_until)}.json"
        )
        heartbeat_path.publish_json({"complete_until": complete_until})

    def close(self) -> None:
        """Signal the end of both streams so that all remaining pending payments are evaluated."""
        self.heartbeat(datetime(9999, 1, 1, tzinfo=UTC))

    def read(self) -> DataFrame:
        return self._output.read()
