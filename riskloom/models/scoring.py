"""Shuffle-free scoring and feature attribution for rows with a ``feature_values`` snapshot."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.feature_spec import FEATURE_NAMES
from riskloom.functions.risk import risk_band
from riskloom.models.ensemble import Ensemble, to_feature_matrix
from riskloom.models.registry import Model
from riskloom.schemas import PROBABILITY

SCORE_COLUMNS = ("probability", "risk_band", "alerted", "model_version", "threshold")

# Placeholder for a missing model. It produces null scores and preserves the output schema.
_NO_MODEL = Model(id=None, version=None, threshold=None, ensemble=None)


def margin(ensemble: Ensemble | None) -> Column:
    """Return the log-odds of fraud, or null if there is no model."""
    if ensemble is None:
        return F.lit(None).cast("double")

    @F.arrow_udf("double")
    def tree_margin(snapshots: pa.Array) -> pa.Array:
        return pa.array(ensemble.margins(to_feature_matrix(snapshots)))

    return tree_margin("feature_values")


def probability(ensemble: Ensemble | None) -> Column:
    """Return the unrounded probability of fraud."""
    return 1 / (1 + F.exp(-margin(ensemble)))


def contributions(ensemble: Ensemble | None) -> Column:
    """Return each feature's signed contribution to the log-odds in model order, or null if there is no model."""
    if ensemble is None:
        return F.lit(None).cast("array<double>")

    @F.arrow_udf("array<double>")
    def tree_contributions(snapshots: pa.Array) -> pa.Array:
        shap_values = ensemble.contributions(to_feature_matrix(snapshots))
        offsets = np.arange(
            0, shap_values.size + 1, shap_values.shape[1], dtype=np.int32
        )
        return pa.ListArray.from_arrays(offsets, shap_values.ravel())

    return tree_contributions("feature_values")


def _build_score_columns(model: Model, raw_probability: Column) -> list[Column]:
    # The risk band and alert flag use the raw probability; only the stored value is rounded to seven decimals.
    threshold = F.lit(model.threshold).cast(PROBABILITY)
    return [
        raw_probability.cast(PROBABILITY).alias("probability"),
        risk_band(raw_probability).alias("risk_band"),
        (raw_probability >= threshold).alias("alerted"),
        F.lit(model.version).cast("string").alias("model_version"),
        threshold.alias("threshold"),
    ]


def with_scores(snapshots: DataFrame, model: Model | None) -> DataFrame:
    """Add the ``SCORE_COLUMNS``. If there is no model, they are null rather than set to a default."""
    model = model or _NO_MODEL
    scored = snapshots.drop(*SCORE_COLUMNS).withColumn(
        "_unrounded", probability(model.ensemble)
    )
    return scored.select("*", *_build_score_columns(model, F.col("_unrounded"))).drop(
        "_unrounded"
    )


def score_transactions(snapshots: DataFrame, model: Model | None) -> DataFrame:
    """Score every row, or return an empty DataFrame if there is no model."""
    return with_scores(snapshots, model).filter(F.lit(model is not None))


def predict_probabilities_by_version(
    snapshots: DataFrame, ensembles: dict[str, Ensemble]
) -> DataFrame:
    """Return one row per snapshot and model ``version`` with the unrounded ``probability``, in a single scan."""
    predictions = (
        F.struct(F.lit(version), probability(ensemble))
        for version, ensemble in ensembles.items()
    )
    scores = F.array(*predictions).cast(
        "array<struct<version: string, probability: double>>"
    )
    return snapshots.select("*", F.inline(scores)).drop("feature_values")


def compute_feature_contributions(
    snapshots: DataFrame, model: Model | None
) -> DataFrame:
    """Replace ``feature_values`` with ``margin``, ``bias`` and one contribution column per feature."""
    ensemble = (model or _NO_MODEL).ensemble
    explained = snapshots.withColumns(
        {
            "margin": margin(ensemble),
            "bias": F.lit(ensemble and ensemble.bias).cast("double"),
            "_values": contributions(ensemble),
        }
    )
    flattened = explained.withColumns(
        {name: F.get("_values", index) for index, name in enumerate(FEATURE_NAMES)}
    )
    return flattened.drop("feature_values", "_values").filter(F.lit(model is not None))


def compute_shadow_scores(
    snapshots: DataFrame, active_model: Model | None, candidates: Sequence[Model]
) -> DataFrame:
    """Return one row per snapshot and candidate model, with ``active`` and ``candidate`` score structs."""

    def build_score_struct(model: Model) -> Column:
        return F.struct(*_build_score_columns(model, probability(model.ensemble)))

    scored = snapshots.select(
        build_score_struct(active_model or _NO_MODEL).alias("active"),
        F.array(*map(build_score_struct, candidates or [_NO_MODEL])).alias(
            "candidates"
        ),
    )
    return scored.filter(F.lit(bool(active_model and candidates))).select(
        "active", F.explode("candidates").alias("candidate")
    )
