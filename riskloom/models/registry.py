"""Model registry: artifact verification, model loading and activation."""

import hashlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from decimal import ROUND_FLOOR, Decimal
from functools import reduce
from operator import and_
from urllib.parse import quote
from uuid import uuid5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.feature_spec import FEATURE_NAMES, FEATURE_VERSION
from riskloom.functions.clock import timestamp_literal
from riskloom.functions.identity import KEY_NAMESPACE
from riskloom.functions.json_text import number_text, parse_json_object, string_value
from riskloom.models.ensemble import Ensemble
from riskloom.schemas import METRICS
from riskloom.sources.files import Location
from riskloom.sources.scratch import materialize

MODEL_NAME = "payment-risk-trees"
# Loaded models are serialized with each task, so they are scored in batches of up to this many artifact bytes.
MODEL_GROUP_BYTES = 64 * 2**20

_NODE_FIELDS = ("cover", "leaf", "feature", "split", "left", "right")
_ARTIFACT_SCHEMA = f"base_margin variant, trees array<array<struct<{', '.join(f'`{n}`: variant' for n in _NODE_FIELDS)}>>>"


@dataclass(frozen=True)
class Model:
    """A verified model and the registry metadata associated with its scores."""

    id: str
    version: str
    threshold: Decimal
    ensemble: Ensemble


def _is_valid_artifact(artifact: Column) -> Column:
    def to_double(value: Column) -> Column:
        return number_text(value).try_cast("double")

    def is_nonempty_and_all_match(items: Column, predicate) -> Column:
        return (F.size(items) > 0) & (
            F.size(F.filter(items, predicate)) == F.size(items)
        )

    def is_valid_tree(nodes: Column) -> Column:
        def is_valid_node(node: Column, index: Column) -> Column:
            is_valid_split = (
                string_value(node["feature"]).isin(*FEATURE_NAMES)
                & to_double(node["split"]).isNotNull()
            )
            for child in (to_double(node["left"]), to_double(node["right"])):
                is_valid_split &= (
                    (child > index) & (child < F.size(nodes)) & (child == F.rint(child))
                )
            return (to_double(node["cover"]) > 0) & (
                to_double(node["leaf"]).isNotNull() | is_valid_split
            )

        return is_nonempty_and_all_match(nodes, is_valid_node)

    return F.coalesce(
        to_double(artifact["base_margin"]).isNotNull()
        & is_nonempty_and_all_match(artifact["trees"], is_valid_tree),
        F.lit(False),
    )


def verify_models(registry: DataFrame) -> DataFrame:
    """Add each model's first validation failure as ``problem``, along with a ``usable`` flag."""
    artifact = F.col("artifact")
    expected_hash = F.col("artifact_sha256")
    problem = (
        F.when(artifact.isNull(), "artifact_missing")
        .when(
            ~expected_hash.rlike(r"\A[0-9a-f]{64}\z")
            | ~F.col("threshold").between(0, 1),
            "invalid_metadata",
        )
        .when(F.col("feature_version") != FEATURE_VERSION, "incompatible_features")
        .when(F.sha2(artifact, 256) != expected_hash, "hash_mismatch")
        .when(~_is_valid_artifact(F.col("_content")), "unreadable")
    )
    parsed = registry.withColumn(
        "_content", parse_json_object(artifact, _ARTIFACT_SCHEMA)
    )
    return (
        parsed.withColumn("problem", problem)
        .withColumn("usable", F.isnull("problem"))
        .drop("_content")
    )


def load_usable_models(registry: DataFrame) -> list[Model]:
    """Load the models that pass verification, oldest first.

    Artifacts are collected to the driver. For large registries, use ``report_by_model``.
    """
    usable_entries = verify_models(registry).filter("usable")
    rows = usable_entries.select(
        F.unix_micros("created_at"), "version", "id", "threshold", "artifact"
    ).collect()
    return [
        Model(row.id, row.version, row.threshold, Ensemble.from_json(row.artifact))
        for row in sorted(rows)
    ]


def report_by_model(
    registry: DataFrame, build_report: Callable[[list[Model]], DataFrame]
) -> DataFrame:
    """Apply ``build_report`` to all usable models in batches and union the results.

    Batches are limited to ``MODEL_GROUP_BYTES``; a larger model gets its own batch. Each batch's
    report is materialized before the next batch is loaded. Corrupt artifacts are never collected
    to the driver.
    """
    batches, remaining_bytes = [], 0
    for model_id, artifact_bytes in (
        verify_models(registry)
        .filter("usable")
        .select("id", F.octet_length("artifact"))
        .collect()
    ):
        if artifact_bytes > remaining_bytes:
            batches.append([])
            remaining_bytes = MODEL_GROUP_BYTES
        batches[-1].append(model_id)
        remaining_bytes -= artifact_bytes
    reports = (
        build_report(load_usable_models(registry.filter(F.col("id").isin(ids))))
        for ids in batches or [[]]
    )
    return reduce(
        DataFrame.unionByName,
        map(materialize, reports) if len(batches) > 1 else reports,
    )


def get_active_entry(registry: DataFrame) -> DataFrame:
    """Return the active registry row. If several are active, use the one with the highest version."""
    return (
        registry.filter(F.col("status") == "active").orderBy(F.desc("version")).limit(1)
    )


def load_active_model(registry: DataFrame) -> Model | None:
    """Load the active model, or return None if it is missing or unusable. There is no fallback model."""
    return next(iter(load_usable_models(get_active_entry(registry))), None)


def candidates(registry: DataFrame) -> DataFrame:
    return registry.filter(F.col("status") == "candidate")


def get_latest_usable_version(registry: DataFrame) -> str | None:
    latest_version = F.max_by("version", F.struct("created_at", "version"))
    return verify_models(registry).filter("usable").agg(latest_version).first()[0]


def activate_models(
    registry: DataFrame, now: datetime, version: str | None = None
) -> DataFrame:
    """Return the registry after activating the given candidate, or all candidates in creation order.

    Activating a usable candidate retires the active model, so only the last accepted candidate
    ends up active. Unusable candidates are rejected, with the reason in ``refusal``.
    """
    is_requested = F.col("status") == "candidate"
    if version is not None:
        is_requested &= F.col("version") == version
    is_accepted = is_requested & F.col("usable")
    sort_key = F.struct("created_at", "version")
    verified = verify_models(registry)
    last_accepted_key = verified.filter(is_accepted).agg(F.max(sort_key)).scalar()
    status = (
        F.when(is_accepted & (sort_key == last_accepted_key), "active")
        .when(
            is_accepted
            | ((F.col("status") == "active") & last_accepted_key.isNotNull()),
            "retired",
        )
        .otherwise(F.col("status"))
    )
    return verified.withColumns(
        {
            "refusal": F.when(is_requested, F.col("problem")),
            "activated_at": F.when(is_accepted, timestamp_literal(now)).otherwise(
                F.col("activated_at")
            ),
            "status": status,
        }
    ).drop("usable", "problem")


def build_candidate_entry(
    ensemble: Ensemble, dataset_id: str, report: Mapping, now: datetime
) -> dict:
    """Build the registry row for a new model, versioned by dataset ID and artifact hash."""
    artifact = ensemble.to_json()
    digest = _sha256(artifact)
    version = f"trees-{dataset_id[:12]}-{digest[:12]}"
    return {
        "id": str(uuid5(KEY_NAMESPACE, f"model:{version}")),
        "name": MODEL_NAME,
        "version": version,
        "feature_version": FEATURE_VERSION,
        "dataset_id": dataset_id,
        "artifact": artifact,
        "artifact_sha256": digest,
        "metrics": {name: report[name] for name in METRICS.names},
        # Round down so that the probability chosen as the threshold still raises an alert.
        "threshold": Decimal(report["threshold"]).quantize(
            Decimal("1e-7"), ROUND_FLOOR
        ),
        "status": "candidate",
        "created_at": now,
        "activated_at": None,
    }


def export_model(entry: Mapping, output_dir: Location) -> Location:
    """Write ``model.json`` and ``metadata.json`` to a subdirectory named after the version."""
    model_dir = output_dir / quote(entry["version"], safe="").replace(".", "%2E")
    (model_dir / "model.json").write_text(entry["artifact"])
    (model_dir / "metadata.json").write_json(
        {key: value for key, value in entry.items() if key != "artifact"}
    )
    return model_dir


def load_exported_model(model_dir: Location) -> Ensemble:
    """Load an exported model, raising ``ValueError`` on a feature version or hash mismatch."""
    metadata = (model_dir / "metadata.json").read_json()
    artifact = (model_dir / "model.json").read_text()
    if metadata["feature_version"] != FEATURE_VERSION:
        raise ValueError(
            f"The model in {model_dir} needs feature version {metadata['feature_version']}"
        )
    if _sha256(artifact) != metadata["artifact_sha256"]:
        raise ValueError(f"The model in {model_dir} does not match its hash")
    return Ensemble.from_json(artifact)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
