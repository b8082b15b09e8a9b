"""Helpers for running vectorized code over a DataFrame of texts with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.arrays import hash_strings, lengths_to_offsets, run_offsets
from riskloom.llm.documents import doc_id, sanitized_text

BATCH_BYTES = 4 * 2**20
_MEMO_WORDS = 750_000
_MAX_CACHE_BYTES = 48 * 2**20


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``size`` bytes of ``column``, plus one row."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        for start, end in pairwise(run_offsets(byte_offsets // size)):
            yield batch[start:end]


def map_texts(
    docs: DataFrame, compute: Callable[[pa.Array], dict], output_schema: str
) -> DataFrame:
    """Apply ``compute`` to batches of full texts and return ``doc_id`` with the computed columns.

    ``compute`` must return a dict of arrays keyed by the column names in ``output_schema``.
    """

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            yield pa.record_batch({"doc_id": batch["doc_id"], **compute(batch["text"])})

    return docs.select(doc_id(), sanitized_text()).mapInArrow(
        process_batches, f"doc_id long, {output_schema}"
    )


def cache_per_worker(spark: SparkSession, make: Callable) -> Callable:
    """Return a getter for use in tasks that lazily calls ``make`` once per worker process and caches the result."""
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(make)})

    def get_or_create():
        cache = broadcast.value
        if "made" not in cache:
            cache["made"] = cloudpickle.loads(cache["recipe"])()
        return cache["made"]

    return get_or_create


class WordCache:
    """A size-bounded cache that memoizes a vectorized function for each distinct word.

    Lookups binary-search the sorted hashes and then compare the words, so hash collisions do not affect results.
    """

    def __init__(self, compute: Callable[[pa.BinaryArray], pa.Array]):
        self._compute = compute
        self._words = pa.array([], pa.binary())
        self._values = compute(self._words)
        # The last entry is a sentinel that maps to no word and keeps every search in bounds.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.array([-1], np.int32)

    def lookup(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the values of the distinct words and each input word's index into those values."""
        encoded = words.cast(pa.binary()).dictionary_encode()
        cache_indices = self._find_or_add(encoded.dictionary)
        values = self._values.take(cache_indices)
        self._forget_latest()
        return values, encoded.indices.to_numpy()

    def _find_or_add(self, distinct_words: pa.BinaryArray) -> np.ndarray:
        hashes = hash_strings(distinct_words)
        slots = np.empty(len(distinct_words), np.int64)
        order = np.argsort(hashes)
        slots[order] = np.searchsorted(self._hashes, hashes[order])
        cache_indices = self._places[slots]
        cached_words = self._words.take(pa.array(cache_indices, mask=cache_indices < 0))
        is_new = (
            pc.not_equal(cached_words, distinct_words)
            .fill_null(True)
            .to_numpy(zero_copy_only=False)
        )

        new_words = distinct_words.filter(is_new)
        insert_order = order[is_new[order]]
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        self._hashes = np.insert(
            self._hashes, slots[insert_order], hashes[insert_order]
        )
        self._places = np.insert(
            self._places, slots[insert_order], cache_indices[insert_order]
        )
        return cache_indices

    def _forget_latest(self) -> None:
        """Evict entries until the cache fits its limits, newest first because frequent words tend to appear early."""
        while (
            len(self._words) > _MEMO_WORDS
            or self._words.nbytes + self._values.nbytes > _MAX_CACHE_BYTES
        ):
            n_retained = len(self._words) * 7 // 8
            is_retained = self._places < n_retained
            self._words, self._values = (
                self._words[:n_retained],
                self._values[:n_retained],
            )
            self._hashes, self._places = (
                self._hashes[is_retained],
                self._places[is_retained],
            )

    def __call__(self, words: pa.Array) -> pa.Array:
        values, indices = self.lookup(words)
        return values.take(indices)
