"""Streaming jobs that incrementally update a store. Checkpoints are kept under the store's folder."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.totals import sum_columns
from riskloom.operators.reporting import daily_series, payment_facts
from riskloom.operators.skew import lookup_by_keys
from riskloom.plans.intake import take_in
from riskloom.plans.reviews import apply_commands
from riskloom.sources.files import AnyPath
from riskloom.sources.scratch import materialize
from riskloom.sources.store import Store
from riskloom.streaming.batches import read_parquet_stream, for_each_batch

_SERIES_BATCH = "daily_series_batch"
_SCORE = ("id", "transaction_id", "probability")


def start_intake(
    store: Store, source: AnyPath, *, drain: bool = False
) -> StreamingQuery:
    """Ingest incoming payment requests, scoring each batch with the model active at the time.

    History and previously seen ids are read from the store, so late requests are never dropped. Replaying
    a batch is a no-op because its requests already have responses.
    """
    return for_each_batch(
        read_parquet_stream(store.spark, source, "score_requests"),
        lambda requests, _: store.run_on_latest(take_in, requests),
        store.folder / "checkpoints" / "intake",
        drain=drain,
    )


def start_reviews(
    store: Store, source: AnyPath, *, drain: bool = False
) -> StreamingQuery:
    """Apply incoming analyst commands in order, each to the state produced by the previous ones."""
    return for_each_batch(
        read_parquet_stream(store.spark, source, "review_commands"),
        lambda commands, _: store.run_on_latest(apply_commands, commands),
        store.folder / "checkpoints" / "reviews",
        drain=drain,
    )


def start_daily_series(
    store: Store, source: AnyPath, *, drain: bool = False
) -> StreamingQuery:
    """Aggregate incoming payments into ``daily_series`` by event date, however late they arrive."""
    return for_each_batch(
        read_parquet_stream(store.spark, source, "stored_transactions"),
        lambda payments, batch_id: store.run_on_latest(
            add_to_daily_series, payments, batch_id
        ),
        store.folder / "checkpoints" / "daily_series",
        drain=drain,
    )


def add_to_daily_series(store: Store, payments: DataFrame, batch_id: int) -> None:
    """Upsert totals for the batch's event dates. The batch id is committed with them to prevent double counting."""
    if batch_id <= store.progress.get(_SERIES_BATCH, -1):
        return
    scores = materialize(
        lookup_by_keys(
            store.read("fraud_scores"), "transaction_id", payments.select("id")
        ).select(*_SCORE)
    )
    alerts = lookup_by_keys(store.read("alerts"), "fraud_score_id", scores.select("id"))
    batch_totals = daily_series(payment_facts(payments, scores, alerts))
    combined = batch_totals.selectExpr("*", "1 AS changed").unionByName(
        store.read("daily_series"), allowMissingColumns=True
    )
    totals = combined.groupBy("event_date").agg(
        *sum_columns(combined.drop("event_date").columns)
    )
    store.commit(
        upsert={"daily_series": totals.filter("changed > 0")},
        progress={_SERIES_BATCH: batch_id},
    )
