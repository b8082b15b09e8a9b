"""Streaming jobs that score incoming feature snapshots.

The active model is looked up and verified for every batch, so an activation takes effect without
a restart, and all scores in a batch come from the same model.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.risk import (
    contribution_direction,
    feature_name,
    top_factor_index,
)
from riskloom.models.registry import Model, load_active_model
from riskloom.models.scoring import SCORE_COLUMNS, contributions, with_scores
from riskloom.operators.skew import lookup_by_keys, filter_by_keys
from riskloom.sources.files import AnyPath
from riskloom.sources.scratch import materialize
from riskloom.sources.store import Store
from riskloom.streaming.batches import BatchTable, read_parquet_stream, for_each_batch


def start_scoring(
    store: Store, source: AnyPath, output: BatchTable, *, drain: bool = False
) -> StreamingQuery:
    """Append one score per snapshot. Score columns are null when no usable model is active."""

    def write_scores(snapshots: DataFrame, batch_id: int) -> None:
        scored = with_scores(
            snapshots, load_active_model(store.latest().read("model_versions"))
        )
        output.append_once(
            scored.select(F.col("id").alias("score_id"), *SCORE_COLUMNS), batch_id
        )

    return for_each_batch(
        read_parquet_stream(store.spark, source, "fraud_scores"),
        write_scores,
        output.checkpoint,
        drain=drain,
    )


def start_alerting(
    store: Store, source: AnyPath, output: BatchTable, *, drain: bool = False
) -> StreamingQuery:
    """Append an alert with an explanation for each snapshot whose score meets the active model's threshold."""

    def write_alerts(snapshots: DataFrame, batch_id: int) -> None:
        registry, transactions, merchants = store.latest().read_all(
            "model_versions", "stored_transactions", "merchants"
        )
        output.append_once(
            build_explained_alerts(
                snapshots, load_active_model(registry), transactions, merchants
            ),
            batch_id,
        )

    return for_each_batch(
        read_parquet_stream(store.spark, source, "fraud_scores"),
        write_alerts,
        output.checkpoint,
        drain=drain,
    )


def build_explained_alerts(
    snapshots: DataFrame,
    model: Model | None,
    transactions: DataFrame,
    merchants: DataFrame,
) -> DataFrame:
    """Return alerted snapshots with their top contributing feature and, where available, payment details."""
    alerted = materialize(
        with_scores(snapshots.select("transaction_id", "feature_values"), model).filter(
            "alerted"
        )
    )
    contributions_col = F.col("contributions")
    top_index = top_factor_index(contributions_col, decimals=9)
    payments = lookup_by_keys(
        transactions, "id", alerted.select("transaction_id")
    ).selectExpr("id AS transaction_id", "merchant_id", "amount", "currency")
    merchants = filter_by_keys(merchants, "id", payments.select("merchant_id"))
    return (
        alerted.withColumn("contributions", contributions(model and model.ensemble))
        .join(payments, "transaction_id", "left")
        .join(
            merchants.selectExpr("id AS merchant_id", "external_ref AS merchant_ref"),
            "merchant_id",
            "left",
        )
        .select(
            "transaction_id",
            "probability",
            "risk_band",
            "model_version",
            "threshold",
            feature_name(top_index).alias("top_feature"),
            contribution_direction(F.get(contributions_col, top_index)).alias(
                "top_direction"
            ),
            "amount",
            "currency",
            "merchant_ref",
        )
    )
