"""A quality classifier: pooled random-indexing vectors, a two-layer network and temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import pack_rows, unpack_rows
from riskloom.llm.documents import doc_id
from riskloom.llm.tasks import map_texts, cache_per_worker
from riskloom.llm.word_vectors import N_FEATURES, learn_word_vectors, pool_texts

MAX_TRAINING_ROWS = 20_000
_HIDDEN_UNITS = 32
_STEPS = 1500
_STEP_ROWS = 128
_LEARNING_RATE = 0.003
_WEIGHT_DECAY = 0.001
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.999
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.2, 20, 201)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Network:
    """Binary classifier with standardized inputs, one ReLU hidden layer and a temperature-scaled logit."""

    centre: np.ndarray
    scale: np.ndarray
    # Hidden weights and biases, then output weights and bias.
    layers: list[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, seed: int) -> "Network":
        """Minimize cross-entropy with Adam. With no training rows, the network always predicts 0.5."""
        rng = np.random.default_rng(seed)
        n_features = features.shape[1]
        hidden_weights = rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS))
        params = [
            hidden_weights,
            np.zeros(_HIDDEN_UNITS),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(1),
        ]
        if not len(labels):
            return cls(np.zeros(n_features), np.ones(n_features), params)
        network = cls(features.mean(axis=0), features.std(axis=0) + 1e-3, params)
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
        for step in range(1, _STEPS + 1):
            rows = rng.integers(len(labels), size=_STEP_ROWS)
            step_size = (
                _LEARNING_RATE
                * np.sqrt(1 - _SQUARE_MOMENTUM**step)
                / (1 - _MOMENTUM**step)
            )
            for param, grad, (avg, avg_sq) in zip(
                params, network.gradients(features[rows], labels[rows]), moments
            ):
                avg += (1 - _MOMENTUM) * (grad - avg)
                avg_sq += (1 - _SQUARE_MOMENTUM) * (grad**2 - avg_sq)
                param -= step_size * avg / (np.sqrt(avg_sq) + 1e-8)
        return network

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_biases, output_weights, output_bias = self.layers
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ hidden_weights + hidden_biases, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        hidden_weights, _, output_weights, _ = self.layers
        inputs, hidden, logits = self._forward(features)
        errors = (_sigmoid(logits) - labels) / len(labels)
        hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_errors + _WEIGHT_DECAY * hidden_weights,
            hidden_errors.sum(axis=0),
            hidden.T @ errors + _WEIGHT_DECAY * output_weights,
            errors.sum(keepdims=True),
        ]

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Network":
        """Return the network with the temperature that minimizes cross-entropy on held-out rows (Guo et al., 2017).

        Targets are smoothed as in Platt scaling; otherwise, separable data would drive the temperature to zero.
        """
        if not len(labels):
            return self
        n_positives = labels.sum()
        targets = np.where(
            labels,
            (n_positives + 1) / (n_positives + 2),
            1 / (len(labels) - n_positives + 2),
        )
        logits = self._forward(features)[2] / _TEMPERATURES[:, None]
        losses = (np.logaddexp(0, logits) - targets * logits).sum(axis=1)
        return replace(self, temperature=float(_TEMPERATURES[losses.argmin()]))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self._forward(features)[2] / self.temperature)


@dataclass(frozen=True)
class QualityClassifier:
    vectors: np.ndarray
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Learn word vectors from all texts and train the network on ``labels`` (``doc_id``, ``quality``).

        At most ``max_training_rows`` labelled documents are sampled by id hash; their features take a
        kilobyte each. Every fifth is held out for temperature calibration. Null labels and labels for
        unknown ids are ignored, a document with conflicting labels counts as good, and rows are
        deduplicated by id. With no labels, every score is 0.5.
        """
        vectors = learn_word_vectors(docs)
        texts = docs.select(doc_id(), "text")
        doc_labels = (
            labels.groupBy(doc_id())
            .agg(F.bool_or(F.col("quality") == 1).alias("good"))
            .dropna()
        )
        matched_labels = doc_labels.join(
            texts.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        sample_key = F.xxhash64("doc_id", F.lit(seed)).alias("draw")
        sample = F.broadcast(
            matched_labels.orderBy(sample_key, "doc_id").limit(max_training_rows)
        )

        def extract_features(batch: pa.Array) -> dict:
            return {
                "features": pack_rows(
                    pool_texts(batch, vectors).ravel(),
                    N_FEATURES * np.arange(len(batch) + 1),
                )
            }

        pooled = map_texts(
            texts.join(sample, "doc_id", "left_semi"),
            extract_features,
            "features binary",
        )
        pooled = pooled.groupBy("doc_id").agg(F.min("features").alias("features"))
        rows = (
            pooled.join(sample, "doc_id")
            .select(sample_key, "features", "good")
            .toArrow()
            .sort_by("draw")
        )
        features = unpack_rows(rows["features"], "f4")[0].reshape(-1, N_FEATURES)
        y = rows["good"].to_numpy()
        holdout = np.arange(len(rows)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
        return cls(
            vectors,
            Network.fit(features[~holdout], y[~holdout], seed).calibrated(
                features[holdout], y[holdout]
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that the full text is of good quality.

        The score depends only on the text. Null and empty texts score the same as a text without words.
        """
        get_model = cache_per_worker(docs.sparkSession, lambda: self)

        def score_batch(texts: pa.Array) -> dict:
            return {
                "score": get_model().network.probabilities(
                    pool_texts(texts, get_model().vectors)
                )
            }

        return map_texts(docs, score_batch, "score double")
