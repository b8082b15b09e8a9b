"""Language identification using unigram models that marginalize over all segmentations of a text.

Each language has its own distribution over the pieces of a fixed, public vocabulary. A word's
likelihood is the sum over all its segmentations into pieces, computed with the forward algorithm.
The probabilities are fitted by expectation-maximization, as in Kudo, "Subword Regularization" (2018).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    VectorizedHashTable,
    lengths_to_offsets,
    pack_rows,
    concat_ranges,
    row_sums,
    run_offsets,
    split_words,
    unpack_rows,
)
from riskloom.llm.documents import materialize_with_shuffle_cleanup, sanitized_text
from riskloom.llm.tasks import (
    WordCache,
    map_texts,
    cache_per_worker,
    split_batches_by_size,
)
from riskloom.llm.vocabulary import read_ranked_tokens
from riskloom.sources.scratch import scratch_scope

UNDETERMINED = "und"
# Limits the size of the model sent to every task (four bytes per language per piece).
MAX_LANGUAGES = 512
# Longer words are split into consecutive segments of this many bytes.
SEGMENT_BYTES = 512
# Smoothing weights for the distribution pooled across languages and for the uniform distribution.
_POOLED_SHARE, _UNIFORM_SHARE = 1e-3, 1e-6
_LATTICE_CELLS = 2**20
_LETTER_BYTE_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)


class PieceTrie:
    """Byte-level trie of vocabulary pieces. Node 0 is the root, and -1 marks a missing node or piece."""

    def __init__(self, pieces: list[bytes]):
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        edge_keys = np.array(
            [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        )
        self.n_pieces = len(pieces)
        self.children = VectorizedHashTable(
            edge_keys, np.arange(1, len(node_ids), dtype=np.int32), -1
        )
        self.piece_at = np.full(len(node_ids), -1, np.int32)
        self.piece_at[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))


class Lattice:
    """Segmentation lattice for a batch of words, with a node per byte boundary and an edge per matching piece."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = unpack_rows(words)
        # The vocabulary marks the start of a word with a leading space.
        data = np.insert(data, offsets[:-1], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        depth = (
            concat_ranges(np.zeros(len(words), np.int64), np.diff(offsets))
            % SEGMENT_BYTES
        ).astype(np.int16)
        segment_offsets = np.append(np.flatnonzero(depth == 0), len(data))
        segment_ids = np.cumsum(depth == 0) - 1
        self._word_offsets = np.searchsorted(segment_offsets, offsets)
        self._node_offsets = segment_offsets + np.arange(len(segment_offsets))

        # Group edges by end depth and length so that no two edges in a group share a node.
        edge_groups, length = {}, 0
        positions = np.arange(len(data))
        state = np.zeros(len(data), np.int64)
        while len(positions):
            state = trie.children.get(256 * state + data[positions + length]).astype(
                np.int64
            )
            length += 1
            positions = positions[state >= 0]
            state = state[state >= 0]
            edges = np.flatnonzero(trie.piece_at[state] >= 0)
            edges = edges[np.argsort(depth[positions[edges]], kind="stable")]
            starts = positions[edges]
            pieces = trie.piece_at[state[edges]]
            sources = starts + segment_ids[starts]
            end_depths = depth[starts] + length
            for lo, hi in pairwise(run_offsets(end_depths)):
                edge_groups[end_depths[lo], length] = (
                    sources[lo:hi],
                    sources[lo:hi] + length,
                    pieces[lo:hi],
                )
            in_bounds = positions + length < segment_offsets[segment_ids[positions] + 1]
            positions = positions[in_bounds]
            state = state[in_bounds]
        self._bundles = [edge_groups[key] for key in sorted(edge_groups)]

    def _sweep(
        self,
        start_nodes: np.ndarray,
        edge_groups: Iterable[tuple],
        log_probs: np.ndarray,
    ) -> np.ndarray:
        log_sums = np.full((self._node_offsets[-1], *log_probs.shape[1:]), -np.inf)
        log_sums[start_nodes] = 0.0
        for sources, targets, pieces in edge_groups:
            incoming = log_sums.take(sources, axis=0) + log_probs.take(pieces, axis=0)
            log_sums[targets] = np.logaddexp(log_sums.take(targets, axis=0), incoming)
        return log_sums

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute (words, languages) log-likelihoods from (pieces, languages) log probabilities."""
        forward = self._sweep(self._node_offsets[:-1], self._bundles, log_probs)
        return row_sums(forward[self._node_offsets[1:] - 1], self._word_offsets)

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts under one language's model using the forward-backward algorithm."""
        end_nodes = self._node_offsets[1:] - 1
        forward = self._sweep(self._node_offsets[:-1], self._bundles, log_probs)
        reversed_edges = (
            (targets, sources, pieces)
            for sources, targets, pieces in reversed(self._bundles)
        )
        backward = self._sweep(end_nodes, reversed_edges, log_probs)
        log_weights = (
            np.log(np.repeat(word_counts, np.diff(self._word_offsets)))
            - forward[end_nodes]
        )
        forward += np.repeat(log_weights, np.diff(self._node_offsets))
        counts = np.zeros(len(log_probs))
        for sources, targets, pieces in self._bundles:
            np.add.at(
                counts,
                pieces,
                np.exp(forward[sources] + log_probs[pieces] + backward[targets]),
            )
        return counts


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models over lowercased words. ASCII digits and punctuation act only as separators."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    trie: PieceTrie
    # Shape: (pieces, languages).
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame, ranks_path: str | Path, iterations: int = 3
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row with a non-null ``lang``, using a ``.tiktoken`` vocabulary.

    The texts are read once. The EM iterations run on the table of distinct words, which stays in Spark.
    """
    labelled = docs.select(F.col("lang").cast("string"), sanitized_text()).filter(
        F.isnotnull("lang")
    )
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values")
    trie = PieceTrie(read_ranked_tokens(ranks_path))
    uniform_log_probs = _compute_smoothed_log_probs(
        np.ones((trie.n_pieces, len(doc_counts)))
    )
    model = LanguageModel(
        tuple(doc_counts), np.log(list(doc_counts.values())), trie, uniform_log_probs
    )
    with scratch_scope():
        words = labelled.mapInArrow(
            _count_words, "lang string, word string, count long"
        )
        words = (
            words.groupBy("lang", "word")
            .agg(F.sum("count").alias("count"))
            .sortWithinPartitions("lang")
        )
        words = materialize_with_shuffle_cleanup(words)
        for _ in range(iterations):
            model = replace(
                model,
                log_probabilities=_compute_smoothed_log_probs(
                    _compute_expected_counts(words, model)
                ),
            )
    return model


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred`` of each full text, and its posterior ``score``.

    Ties are broken by language name, ascending. Null texts and texts without letters get ``und`` with
    score 0, as do all texts if the model was fitted without labelled rows.
    """
    get_classifier = cache_per_worker(docs.sparkSession, lambda: _Classifier(model))
    return map_texts(
        docs,
        lambda texts: get_classifier().classify(texts),
        "lang_pred string, score double",
    )


def _compute_expected_counts(
    words: DataFrame, current_model: LanguageModel
) -> np.ndarray:
    get_model = cache_per_worker(words.sparkSession, lambda: current_model)

    def run_e_step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = get_model()
        counts = np.zeros(model.log_probabilities.shape)
        for batch in split_batches_by_size(batches, "word", _LATTICE_CELLS):
            for lang in batch["lang"].unique():
                lang_rows = batch.filter(pc.equal(batch["lang"], lang))
                lang_idx = model.languages.index(lang.as_py())
                lattice = Lattice(model.trie, lang_rows["word"])
                log_probs = model.log_probabilities[:, lang_idx].copy()
                counts[:, lang_idx] += lattice.expected_counts(
                    log_probs, lang_rows["count"].to_numpy()
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts.flat[cells]})

    cells, sums = (
        words.mapInArrow(run_e_step, "cell long, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
        .columns
    )
    totals = np.zeros(current_model.log_probabilities.shape)
    totals.flat[cells.to_numpy()] = sums.to_numpy()
    return totals


class _Classifier:
    def __init__(self, model: LanguageModel):
        self._model = model
        self._memo = WordCache(self._score_words)

    def _score_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        model, scores = self._model, [np.empty(0)]
        for batch in split_batches_by_size(
            [pa.record_batch({"word": words})], "word", _LATTICE_CELLS // self._width
        ):
            scores.append(
                Lattice(model.trie, batch["word"])
                .log_likelihoods(model.log_probabilities)
                .ravel()
            )
        return pack_rows(
            np.concatenate(scores, dtype="<f4"),
            lengths_to_offsets(np.full(len(words), self._width)),
        )

    @property
    def _width(self) -> int:
        return max(1, len(self._model.languages))

    def classify(self, texts: pa.Array) -> dict:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self._model.languages:
            words, offsets = _extract_letter_words(texts)
            packed_scores, word_indices = self._memo.lookup(words)
            word_scores = unpack_rows(packed_scores, "<f4")[0].reshape(-1, self._width)
            for row in np.flatnonzero(
                pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
            ):
                distinct, counts = np.unique(
                    word_indices[offsets[row] : offsets[row + 1]], return_counts=True
                )
                log_joint = self._model.log_priors + counts @ word_scores[distinct]
                predictions[row] = self._model.languages[log_joint.argmax()]
                scores[row] = 1 / np.exp(log_joint - log_joint.max()).sum()
        return {"lang_pred": pa.array(predictions, pa.string()), "score": scores}


def _extract_letter_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = unpack_rows(pc.utf8_lower(texts))
    return split_words(pack_rows(_LETTER_BYTE_TABLE[data], offsets).view(pa.string()))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        for lang in batch["lang"].unique():
            words, _ = _extract_letter_words(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            distinct, counts = words.value_counts().flatten()
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(distinct)),
                    "word": distinct,
                    "count": counts,
                }
            )


def _compute_smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    """Compute log probabilities, smoothed so that a piece unseen in every language favours none of them."""
    per_lang = counts / np.maximum(counts.sum(axis=0), 1)
    pooled = counts.sum(axis=1, keepdims=True) / max(counts.sum(), 1)
    smoothed = (
        (1 - _POOLED_SHARE - _UNIFORM_SHARE) * per_lang
        + _POOLED_SHARE * pooled
        + _UNIFORM_SHARE / len(counts)
    )
    return np.log(smoothed).astype(np.float32)
