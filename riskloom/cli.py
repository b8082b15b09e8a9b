"""Job entry points for ``python -m riskloom`` and ``spark-submit``.

Each command is a function whose parameters define its CLI options. A command may return a small
result, which is printed as JSON.
"""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from riskloom import __version__
from riskloom.functions.clock import TimeRange
from riskloom.models.registry import active_model_summary
from riskloom.models.training import DEFAULT_SEED, TreeSettings
from riskloom.operators import alerts
from riskloom.plans import (
    chain,
    dashboard,
    features,
    intake,
    loading,
    reference,
    reviews,
    serving,
    training,
    validation,
)
from riskloom.schemas import TABLES
from riskloom.session import build_session
from riskloom.sources.dataset import FeatureDataset
from riskloom.sources.deliveries import read_delivery
from riskloom.sources.snapshot import DATASETS, Snapshot, scan_jsonl
from riskloom.sources.store import Store
from riskloom.sources.synthetic import generate_history
from riskloom.sources.tables import read_history
from riskloom.streaming import operations, scoring
from riskloom.streaming.account_features import AccountFeatures, start_account_features
from riskloom.streaming.batches import BatchTable
from riskloom.streaming.deliveries import DeliveryRouter
from riskloom.streaming.timeouts import TimeoutMonitor


def _read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(TABLES[table]).parquet(path)


def _load_alert_context(store: Store) -> DataFrame:
    return alerts.alert_context(
        *store.read_all("alerts", "fraud_scores", "stored_transactions", "merchants")
    )


def _summarize_manifest(manifest: dict) -> dict:
    return {
        key: manifest[key]
        for key in ("dataset_id", "row_count", "fraud_count", "rejected_count")
    }


def generate(spark, output: str, rows: int = 50_000, seed: int = DEFAULT_SEED):
    """Write a snapshot of synthetic payments with injected fraud."""
    return (
        Snapshot(spark, output)
        .write(*generate_history(spark, seed, rows), seed=seed)
        .manifest()
    )


def export_snapshot(spark, tables: str, output: str):
    """Write accounts, merchants and raw payments as a JSON Lines snapshot."""
    return Snapshot(spark, output).write(*read_history(spark, tables)).manifest()


def import_snapshot(spark, source: str, output: str):
    """Make a snapshot of a folder's accounts.jsonl, merchants.jsonl and transactions.jsonl."""
    tables = {
        name: scan_jsonl(spark, f"{source}/{name}.jsonl", schema)
        for name, schema in DATASETS.items()
    }
    return Snapshot(spark, output).write(**tables).manifest()


def build_features(spark, snapshot: str, output: str):
    """Validate a snapshot and build the feature dataset."""
    return _summarize_manifest(
        features.build_feature_dataset(spark, snapshot, output).manifest()
    )


def build_from_delivery(spark, delivery: str, tables: str, output: str):
    """Build the feature dataset directly from plain JSON Lines files and the reference tables."""
    return _summarize_manifest(
        features.build_from_delivery(spark, delivery, tables, output).manifest()
    )


def backfill(spark, dataset: str, first: date, last: date):
    """Rebuild the feature dataset for a date range."""
    return _summarize_manifest(
        features.backfill(FeatureDataset(spark, dataset), first, last)
    )


def merge_delivery(spark, dataset: str, delivery: str):
    """Merge late-arriving and redelivered payments into the feature dataset."""
    return _summarize_manifest(
        features.merge_delivery(
            FeatureDataset(spark, dataset), read_delivery(spark, delivery)
        )
    )


def create_store(spark, store: str, tables: str):
    """Create a store from a directory of Parquet tables."""
    return {"version": Store.create(spark, store, tables).version}


def load_store(spark, store: str, tables: str):
    """Load tables into an empty store, quarantining rows that violate its constraints."""
    target = Store(spark, store)
    loading.load_store(target, tables)
    return target.read("rejected_rows").groupBy("table_name", "rejection").count()


def compact_store(spark, store: str):
    """Compact a store by merging its updates into the base tables."""
    Store(spark, store).run_on_latest(Store.compact)


def train(spark, dataset: str, store: str, seed: int = DEFAULT_SEED):
    """Train a model on the feature dataset, export it to the store and register it as a candidate."""
    settings = TreeSettings(seed=seed)
    return training.train_candidate(
        FeatureDataset(spark, dataset), Store(spark, store), datetime.now(UTC), settings
    )


def retrain(spark, store: str, seed: int = DEFAULT_SEED):
    """Train a candidate on serving-time feature snapshots and the labels collected since."""
    predictions = training.retrain_on_stored_labels(
        Store(spark, store), datetime.now(UTC), TreeSettings(seed=seed)
    )
    return predictions.groupBy("label").avg("stored_probability", "probability")


def evaluate(spark, store: str, version: str = ""):
    """Show the training report for a model version, or the evaluation of the active model."""
    registry = Store(spark, store)
    return (
        training.read_report(registry, version)
        if version
        else active_model_summary(registry.read("model_versions"))
    )


def activate_model(spark, store: str, version: str):
    """Verify a candidate model and activate it for serving."""
    serving.activate_or_fail(Store(spark, store), datetime.now(UTC), version)


def score_history(spark, dataset: str, store: str, output: str):
    """Score the feature dataset with the active model."""
    registry = Store(spark, store).read("model_versions")
    scores = serving.score_history(
        FeatureDataset(spark, dataset).read(), registry, output
    )
    return scores.groupBy("risk_band").count()


def validate(spark, store: str):
    """Split the store's raw payments into valid and quarantined rows."""
    validation.validate_history(Store(spark, store))


def replay_quarantine(spark, store: str):
    """Release quarantined payments whose account and merchant are now known."""
    return (
        validation.replay_quarantine(Store(spark, store)).groupBy("new_reason").count()
    )


def upsert_reference(spark, store: str, delivery: str):
    """Upsert accounts and merchants from a delivery."""
    reference.upsert_reference_data(
        Store(spark, store), read_delivery(spark, delivery), datetime.now(UTC)
    )


def take_in(spark, store: str, requests: str):
    """Validate, store and score payment requests, and raise their alerts."""
    intake.take_in(
        Store(spark, store), _read_parquet(spark, requests, "score_requests")
    )


def rescore(spark, store: str):
    """Score stored payments that have no score."""
    return (
        intake.rescore_failed(Store(spark, store), datetime.now(UTC))
        .groupBy("result")
        .count()
    )


def raise_alerts(spark, store: str):
    """Raise any missing alerts for stored scores."""
    return {
        "raised": intake.raise_missing_alerts(
            Store(spark, store), datetime.now(UTC)
        ).count()
    }


def review(spark, store: str, commands: str):
    """Apply analysts' status changes and decisions."""
    reviews.apply_commands(
        Store(spark, store), _read_parquet(spark, commands, "review_commands")
    )


def show_payment(spark, store: str, id: str):
    """Look up the scoring result of a payment."""
    tables = Store(spark, store).read_all(
        "stored_transactions", "fraud_scores", "model_versions", "alerts"
    )
    return alerts.transaction_results(*tables, ids=spark.sql("SELECT :id", {"id": id}))


def show_queue(
    spark,
    store: str,
    start: datetime,
    end: datetime,
    status: str = "",
    min_risk: Decimal = Decimal(0),
    merchant: str = "",
    channel: str = "",
    country: str = "",
    limit: int = 50,
    after: str = "",
):
    """List one page of alerts raised in a time range; pass the last alert id as --after to get the next page."""
    context = _load_alert_context(Store(spark, store))
    search = alerts.AlertSearch(
        TimeRange(start, end), status, min_risk, merchant, channel, country
    )
    return alerts.alert_page(
        context, search, limit, alerts.QueueKey.of(context, after) if after else None
    )


def show_alert(spark, store: str, id: str):
    """Show the details of an alert, including its history and review decisions."""
    source_store = Store(spark, store)
    alert_tables = [
        _load_alert_context(source_store),
        *source_store.read_all("alert_history", "review_decisions"),
    ]
    id = alerts.require_alert(alert_tables[0], id)
    context, history, decisions = (
        df.filter(df["alert_id"] == id) for df in alert_tables
    )
    return alerts.alert_detail(
        context, source_store.read("model_versions"), history, decisions
    )


def show_dashboard(spark, store: str, start: datetime, end: datetime):
    """Summarize payments in a time range; both bounds must include a time zone."""
    return dashboard.dashboard(Store(spark, store), TimeRange(start, end))


def refresh_summary(spark, store: str):
    """Refresh the stored daily summary."""
    dashboard.refresh_daily_summary(Store(spark, store))


def audit(spark, store: str, output: str):
    """Check the store's constraints and write the ids of rows that violate them."""
    return validation.audit_store(Store(spark, store), output)


def run_chain(spark, tables: str, output: str, now: datetime, seed: int = DEFAULT_SEED):
    """Run or resume the end-to-end pipeline, from snapshot to dashboard."""
    return chain.run_chain(spark, tables, output, now, TreeSettings(seed=seed))


def stream_to_store(
    spark,
    job: Literal["intake", "reviews", "series"],
    store: str,
    source: str,
    drain: bool = False,
):
    """Update a store from a stream of incoming Parquet files."""
    jobs = {
        "intake": operations.start_intake,
        "reviews": operations.start_reviews,
        "series": operations.start_daily_series,
    }
    jobs[job](Store(spark, store), source, drain=drain).awaitTermination()


def stream_scores(
    spark,
    store: str,
    source: str,
    output: str,
    alerts_only: bool = False,
    drain: bool = False,
):
    """Score a stream of feature snapshots with the currently active model."""
    start_query = scoring.start_alerting if alerts_only else scoring.start_scoring
    start_query(
        Store(spark, store), source, BatchTable(spark, output), drain=drain
    ).awaitTermination()


def stream_features(spark, source: str, output: str, drain: bool = False):
    """Compute trailing-window account features for a stream of payments."""
    start_account_features(
        source, BatchTable(spark, output), drain=drain
    ).awaitTermination()


def show_expired_history(spark, output: str):
    """List expired history directories from earlier stream-features runs that are safe to delete."""
    return AccountFeatures(BatchTable(spark, output)).expired_segments()


def stream_deliveries(spark, store: str, source: str, output: str, drain: bool = False):
    """Route a stream of delivered payment lines to the valid or quarantine output."""
    DeliveryRouter(spark, output).start(
        Store(spark, store), source, drain=drain
    ).awaitTermination()


def stream_timeouts(
    spark,
    payments: str,
    scores: str,
    output: str,
    disorder_seconds: int = 60,
    drain: bool = False,
):
    """Flag payments that time out waiting for a scoring result."""
    monitor = TimeoutMonitor(spark, output, timedelta(seconds=disorder_seconds))
    monitor.start(payments, scores, drain=drain).awaitTermination()


COMMANDS = (
    generate,
    export_snapshot,
    import_snapshot,
    build_features,
    build_from_delivery,
    backfill,
    merge_delivery,
    create_store,
    load_store,
    compact_store,
    train,
    retrain,
    evaluate,
    activate_model,
    score_history,
    validate,
    replay_quarantine,
    upsert_reference,
    take_in,
    rescore,
    raise_alerts,
    review,
    show_payment,
    show_queue,
    show_alert,
    show_dashboard,
    refresh_summary,
    audit,
    run_chain,
    stream_to_store,
    stream_scores,
    stream_features,
    show_expired_history,
    stream_deliveries,
    stream_timeouts,
)


def _build_argument_options(parameter: inspect.Parameter) -> dict:
    param_type = parameter.annotation
    if param_type is bool:
        return {"action": "store_true"}
    options = (
        {"required": True}
        if parameter.default is parameter.empty
        else {"default": parameter.default}
    )
    if get_origin(param_type) is Literal:
        return options | {"choices": get_args(param_type)}
    return options | {"type": getattr(param_type, "fromisoformat", param_type)}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Payment-risk jobs on Spark."
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_argument_options(parameter),
            )

    args = vars(parser.parse_args(argv))
    result = args.pop("command")(
        SparkSession.getActiveSession() or build_session(), **args
    )
    if isinstance(result, DataFrame):
        result = result.toArrow().to_pylist()
    if result is not None:
        print(json.dumps(result, indent=2, default=str))
