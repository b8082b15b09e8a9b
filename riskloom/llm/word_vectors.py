"""Word vectors learned by random indexing (Kanerva et al., 2000), with document-level pooling.

Every term has a fixed, sparse, random index vector. Its word vector is the sum of the index vectors
of its context terms across the corpus. Each word maps to two terms: its hash bucket and its word shape
(case, digits and punctuation at either end), which acts as a fallback for rare words. The embedding
table therefore has a fixed size of 9 MB, regardless of corpus size.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import hash_strings, mix64, split_words, unpack_rows
from riskloom.llm.documents import sanitized_text
from riskloom.llm.tasks import split_batches_by_size

DIMENSIONS = 64
# Mean and standard deviation of the word and shape vectors, plus the log word count.
N_FEATURES = 4 * DIMENSIONS + 1
_WORD_TERMS, _SHAPE_TERMS = 2**15, 2**11
_N_TERMS = _WORD_TERMS + _SHAPE_TERMS
_INDEX_VECTOR_NONZEROS = 4


def _get_byte_shape(byte: int) -> int:
    character = chr(byte)
    if byte > 127 or character.islower():
        return ord("a")
    return ord(
        "A" if character.isupper() else "0" if character.isdigit() else character
    )


_BYTE_SHAPES = np.array([_get_byte_shape(byte) for byte in range(256)], np.uint64)


def extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a two-row array of word and shape term ids, and each text's column offsets into it."""
    words, offsets = split_words(texts)
    word_bytes, byte_offsets = unpack_rows(words)
    first = byte_offsets[:-1]
    last = byte_offsets[1:] - 1
    shapes = np.zeros(len(words), np.uint64)
    for byte_indices in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        shapes = shapes << 8 | _BYTE_SHAPES[word_bytes[byte_indices]]
    terms = np.stack(
        [hash_strings(words) % _WORD_TERMS, _WORD_TERMS + mix64(shapes) % _SHAPE_TERMS]
    )
    return terms.view(np.int64), offsets


def build_index_positions() -> np.ndarray:
    """Return the nonzero positions in each term's index vector. Their values alternate between +1 and -1."""
    hashes = mix64(np.arange(1, _INDEX_VECTOR_NONZEROS * _N_TERMS + 1, dtype=np.uint64))
    return (
        (hashes % DIMENSIONS).astype(np.int8).reshape(_INDEX_VECTOR_NONZEROS, _N_TERMS)
    )


def learn_word_vectors(docs: DataFrame, window: int = 2) -> np.ndarray:
    """Learn a unit vector for each term from its context within ``window`` words, across all texts.

    Terms with no context get a zero vector. The sums are integers, so they do not depend on partitioning.
    """

    def sum_context_vectors(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra row collects pairs that cross a document boundary and is discarded.
        sums = np.zeros((_N_TERMS + 1, DIMENSIONS), np.int64)
        positions = build_index_positions()
        for batch in split_batches_by_size(batches, "text"):
            terms, offsets = extract_terms(batch["text"])
            doc_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
            for distance in range(1, window + 1):
                is_same_doc = doc_indices[distance:] == doc_indices[:-distance]
                left_terms = terms[:, :-distance]
                right_terms = terms[:, distance:]
                for target_terms, context_terms in (
                    (left_terms, right_terms),
                    (right_terms, left_terms),
                ):
                    row_offsets = (
                        np.where(is_same_doc, target_terms, _N_TERMS) * DIMENSIONS
                    )
                    for entry_index, entry_positions in enumerate(positions):
                        np.add.at(
                            sums.ravel(),
                            (row_offsets + entry_positions[context_terms]).ravel(),
                            (-1) ** entry_index,
                        )
        nonzero_terms = np.flatnonzero(sums[:-1].any(axis=1))
        vectors = pa.ListArray.from_arrays(
            DIMENSIONS * np.arange(len(nonzero_terms) + 1), sums[nonzero_terms].ravel()
        )
        yield pa.record_batch({"term": nonzero_terms, "context": vectors})

    partial_sums = docs.select(sanitized_text()).mapInArrow(
        sum_context_vectors, "term long, context array<long>"
    )
    elementwise_sum = F.array(
        *(F.sum(F.col("context")[dimension]) for dimension in range(DIMENSIONS))
    )
    terms, sums = (
        partial_sums.groupBy("term")
        .agg(elementwise_sum)
        .toArrow()
        .sort_by("term")
        .columns
    )
    vectors = np.zeros((_N_TERMS, DIMENSIONS), np.float32)
    if len(terms):
        # A few frequent words dominate every context, so subtract the mean to remove that common component.
        unit_vectors = _l2_normalize(
            sums.combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, DIMENSIONS)
            .astype(float)
        )
        vectors[terms.to_numpy()] = _l2_normalize(
            unit_vectors - unit_vectors.mean(axis=0)
        )
    return vectors


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def pool_texts(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool the vectors of all words in each text into ``N_FEATURES`` features. Texts with no words get zeros."""
    terms, offsets = extract_terms(texts)
    moments = np.zeros((2, len(texts), len(terms), DIMENSIONS), np.float32)
    for row, (start, end) in enumerate(pairwise(offsets)):
        distinct_terms, counts = np.unique(terms[:, start:end], return_counts=True)
        is_shape = distinct_terms >= _WORD_TERMS
        term_vectors = vectors[distinct_terms]
        weights = (
            np.stack([~is_shape, is_shape]) * counts / max(1, end - start)
        ).astype(np.float32)
        moments[0, row], moments[1, row] = (
            weights @ term_vectors,
            weights @ term_vectors**2,
        )
    means, mean_squares = moments.reshape(2, len(texts), 2 * DIMENSIONS)
    std_devs = np.sqrt(np.maximum(mean_squares - means**2, 0))
    return np.column_stack([means, std_devs, np.log1p(np.diff(offsets))]).astype(
        np.float32
    )
