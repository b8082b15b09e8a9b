"""Word-shingle sets for prefix filtering, globally ordered by ascending document frequency.

Frequencies are computed without exploding to one row per shingle. Texts are hash-partitioned into
chunks. Each chunk shuffles its packed partial counts to hash buckets, which return totals only for
shingles that occur more than once. Even a shingle in every document costs only one entry per chunk.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    GOLDEN_GAMMA,
    VectorizedHashTable,
    hash_strings,
    mix64,
    lengths_to_offsets,
    pack_rows,
    pack_pair_keys,
    concat_ranges,
    row_sums,
    run_offsets,
    split_words,
    unpack_rows,
)
from riskloom.llm.documents import ROW_KEY_TYPE, doc_id, row_key, sanitized_text

# Per-row memory overhead in a task, excluding the text.
_ROW_BYTES = 64
_MAX_FREQUENCY = 2**32 - 1
_SHINGLE_COUNTS_SCHEMA = "bucket long, chunk long, tails binary, counts binary"
_PROFILE_SCHEMA = (
    f"doc_id long, row_key {ROW_KEY_TYPE}, size long, set_key binary, "
    "candidate struct<home: long, group_key: binary, n_indexed: long, prefix: array<long>, rest: array<long>>"
)
_ROW_KEY_ARROW_TYPE = pa.struct({"id": pa.int64(), "hash": pa.int64()})
_HASHES_ARROW_TYPE = pa.list_(pa.int64())
_CANDIDATE_ARROW_TYPE = pa.struct(
    {
        "home": pa.int64(),
        "group_key": pa.binary(),
        "n_indexed": pa.int64(),
        "prefix": _HASHES_ARROW_TYPE,
        "rest": _HASHES_ARROW_TYPE,
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Sets of ``width``-word shingles match when their Jaccard similarity is at least ``threshold``."""

    threshold: Fraction = Fraction(4, 5)
    width: int = 5

    def __post_init__(self):
        if (
            not isinstance(self.threshold, Fraction)
            or not 0 < self.threshold <= 1
            or self.width < 1
        ):
            raise ValueError(
                "The threshold must be a Fraction in (0, 1], and the width positive"
            )

    def prefix_length(self, size: int) -> int:
        """Return the length of the prefix that is guaranteed to overlap every matching set."""
        return size - math.ceil(self.threshold * size) + 1

    def indexed_length(self, size: int) -> int:
        """Return the prefix length for matches of equal or larger size, which require more overlap."""
        return size - math.ceil(2 * self.threshold / (1 + self.threshold) * size) + 1


def build_shingle_profiles(
    docs: DataFrame, config: SimilarityConfig, chunk_bytes: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, shingle set ``size``, 128-bit ``set_key`` and ``candidate``.

    Shingles unique to one row sort first and cannot match, so they are omitted. ``candidate`` is null
    if they fill the entire prefix. Otherwise it holds the remaining ``prefix``, its indexed length
    ``n_indexed``, the ``rest`` of the set, a ``group_key`` shared by sets with the same prefix and
    size, and ``home``, a blocking key that similar sets are likely to share.
    """
    texts = docs.select(doc_id(), row_key(), sanitized_text())
    total_bytes = texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    n_chunks = total_bytes // chunk_bytes + 1
    chunks = texts.withColumn(
        "chunk", F.pmod(F.xxhash64("row_key"), F.lit(n_chunks))
    ).repartition("chunk")

    def count_shingles(chunk: pa.Table) -> pa.Table:
        shingles, _ = build_shingle_sets(chunk["text"].combine_chunks(), config.width)
        keys, counts = np.unique(
            _build_frequency_keys(shingles, n_chunks), return_counts=True
        )
        offsets = run_offsets(keys >> 32)
        bucket_ids = keys[offsets[:-1]] >> 32
        return _build_counts_table(
            bucket_ids,
            np.full(len(bucket_ids), chunk["chunk"][0].as_py()),
            keys,
            counts,
            offsets,
        )

    def build_chunk_profiles(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        shingles, offsets = build_shingle_sets(
            chunk["text"].combine_chunks(), config.width
        )
        (low_bits, row_offsets), (counts, _) = unpack_rows(
            totals["tails"], "<u4"
        ), unpack_rows(totals["counts"], "<u4")
        frequency_lookup = VectorizedHashTable(
            pack_pair_keys(
                np.repeat(totals["bucket"].to_numpy(), np.diff(row_offsets)), low_bits
            ),
            counts,
            1,
        )
        return _build_profile_table(
            chunk,
            shingles,
            frequency_lookup.get(_build_frequency_keys(shingles, n_chunks)),
            offsets,
            config,
        )

    totals = (
        chunks.groupBy("chunk")
        .applyInArrow(count_shingles, _SHINGLE_COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_aggregate_bucket_counts, _SHINGLE_COUNTS_SCHEMA)
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(totals.groupBy("chunk"))
        .applyInArrow(build_chunk_profiles, _PROFILE_SCHEMA)
    )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text as a ragged array."""
    words, word_offsets = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that texts shorter than the shingle width still produce one window.
    padded_hashes = np.insert(
        hash_strings(words), np.repeat(word_offsets[1:], width - 1), 0
    )
    window_hashes = padded_hashes
    for shift in range(1, width):
        window_hashes = window_hashes[:-1] * GOLDEN_GAMMA + padded_hashes[shift:]
    n_words = np.diff(word_offsets)
    n_windows = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    shingles = mix64(
        window_hashes[
            concat_ranges(
                word_offsets[:-1] + (width - 1) * np.arange(len(texts)), n_windows
            )
        ]
    ).view(np.int64)

    offsets = lengths_to_offsets(n_windows)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def _build_frequency_keys(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack each shingle's bucket id and low 32 hash bits into a key.

    Key collisions only overestimate frequencies, so they never cause a missed match.
    """
    return pack_pair_keys((shingles >> 32) % n_buckets, shingles & 0xFFFFFFFF)


def _build_counts_table(
    bucket_ids, chunk_ids, keys: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    low_bits = pack_rows(keys.astype("<u4"), offsets)
    counts = pack_rows(counts.astype("<u4"), offsets)
    return pa.table(
        {"bucket": bucket_ids, "chunk": chunk_ids, "tails": low_bits, "counts": counts}
    )


def _aggregate_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return, per chunk, the totals of shingles that occur more than once."""
    (low_bits, offsets), (counts, _) = unpack_rows(bucket["tails"], "<u4"), unpack_rows(
        bucket["counts"], "<u4"
    )
    # Sorting the hash bits and index as one packed integer is several times faster than an argsort.
    sorted_keys = np.sort(
        pack_pair_keys(low_bits.view("<i4"), np.arange(len(low_bits)))
    )
    order = sorted_keys & 0xFFFFFFFF
    group_offsets = run_offsets(sorted_keys >> 32)
    totals = np.empty(len(low_bits), np.int64)
    totals[order] = np.repeat(
        np.minimum(row_sums(counts[order], group_offsets), _MAX_FREQUENCY),
        np.diff(group_offsets),
    )
    is_repeated = totals > 1
    offsets = lengths_to_offsets(is_repeated)[offsets]
    totals_table = _build_counts_table(
        bucket["bucket"],
        bucket["chunk"],
        low_bits[is_repeated],
        totals[is_repeated],
        offsets,
    )
    return totals_table.filter(np.diff(offsets) > 0)


def _build_profile_table(
    chunk: pa.Table,
    shingles: np.ndarray,
    frequencies: np.ndarray,
    offsets: np.ndarray,
    config: SimilarityConfig,
) -> pa.Table:
    row_slices = [slice(*bounds) for bounds in pairwise(offsets.tolist())]
    candidates = [
        _build_candidate(shingles[row_slice], frequencies[row_slice], config)
        for row_slice in row_slices
    ]
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "row_key": chunk["row_key"].cast(_ROW_KEY_ARROW_TYPE),
            "size": np.diff(offsets),
            "set_key": [
                xxhash.xxh3_128_digest(shingles[row_slice]) for row_slice in row_slices
            ],
            "candidate": pa.array(candidates, _CANDIDATE_ARROW_TYPE),
        }
    )


def _build_candidate(
    shingles: np.ndarray, frequencies: np.ndarray, config: SimilarityConfig
) -> dict | None:
    size = len(shingles)
    n_unique = int(np.count_nonzero(frequencies == 1))
    n_prefix = config.prefix_length(size) - n_unique
    if not size or n_prefix <= 0:
        return None
    order = np.argsort(frequencies, kind="stable")[n_unique:]
    shared_shingles = shingles[order]
    frequencies = frequencies[order]
    n_indexed = max(0, config.indexed_length(size) - n_unique)
    # The blocking key (home) is a MinHash over shingles close in frequency to the last prefix shingle.
    # This excludes both a near-duplicate's own edits and boilerplate shared with unrelated texts. Sets
    # with no indexed shingles cannot match each other, so the low bit separates them to skip those comparisons.
    relative_frequencies = frequencies / frequencies[n_prefix - 1]
    min_hash = int(
        shared_shingles[
            (relative_frequencies >= 0.5) & (relative_frequencies <= 2)
        ].min()
    )
    return {
        "home": min_hash & ~1 | (n_indexed > 0),
        "group_key": xxhash.xxh3_128_digest(shared_shingles[:n_prefix], seed=size),
        "n_indexed": n_indexed,
        "prefix": shared_shingles[:n_prefix],
        "rest": shared_shingles[n_prefix:],
    }
