import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import tasks
from riskloom.llm.arrays import (
    VectorizedHashTable,
    hash_strings,
    pack_rows,
    row_sums,
    split_words,
    unpack_rows,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, words_of


def test_hash_table_returns_stored_value_or_default():
    keys = np.unique(np.random.default_rng(0).integers(2**62, size=40_000))
    actual = VectorizedHashTable(keys[::2], np.arange(len(keys[::2])), -7).get(keys)
    assert (actual[::2] == np.arange(len(keys[::2]))).all() and (
        actual[1::2] == -7
    ).all()
    assert (VectorizedHashTable(keys[:0], keys[:0], -7).get(keys) == -7).all()


def test_ragged_rows_round_trip_after_slicing():
    flat_values, offsets = unpack_rows(
        pack_rows(np.arange(6, dtype="<u4"), np.array([0, 2, 2, 5, 6, 6]))[1:], "<u4"
    )
    assert (flat_values.tolist(), offsets.tolist()) == ([2, 3, 4, 5], [0, 0, 3, 4, 4])
    assert row_sums(flat_values, offsets).tolist() == [0, 9, 5, 0]


def test_splits_words_on_ascii_whitespace_only():
    words, offsets = split_words(pa.array(EDGE_CASE_TEXTS[1:]))
    assert pa.ListArray.from_arrays(offsets, words).to_pylist() == list(
        map(words_of, EDGE_CASE_TEXTS[1:])
    )


def test_string_hashes_use_all_bytes_and_ignore_array_position():
    strings = [
        "",
        "\0",
        "a",
        "a\0",
        "abcdefgh",
        "abcdefghi",
        "abcdefghj",
        "x" * 99 + "y",
        "x" * 100,
    ]
    strings += [
        "x" * length + suffix for length in (127, 128, 5_000_000) for suffix in "xy"
    ]
    hashes = hash_strings(pa.array(strings)).tolist()
    assert len(set(hashes)) == len(strings)
    assert hash_strings(pa.array(strings[::-1])).tolist() == hashes[::-1]


def test_splitting_batches_preserves_rows_and_order():
    texts = ["a" * length for length in (0, 5, 50, 1, 0, 9, 9)]
    batches = list(
        tasks.split_batches_by_size([pa.record_batch({"text": texts})], "text", 10)
    )
    assert (
        len(batches) > 1 and pa.Table.from_batches(batches)["text"].to_pylist() == texts
    )


def test_word_cache_recomputes_words_beyond_capacity(monkeypatch):
    monkeypatch.setattr(tasks, "_MEMO_WORDS", 3)
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(map(len, words.to_pylist()), pa.int64())

    cache = tasks.WordCache(compute_lengths)
    words = pa.array(["a", "bb", "a", "ccc", "dddd"])
    assert cache(words).to_pylist() == cache(words).to_pylist() == [1, 2, 1, 3, 4]
    assert cache_misses == [b"a", b"bb", b"ccc", b"dddd", b"dddd"]


@pytest.mark.parametrize(
    "hash_of", [hash_strings, lambda words: ~(hash_strings(words) % np.uint64(3))]
)
def test_word_cache_handles_hash_collisions(monkeypatch, hash_of):
    monkeypatch.setattr(tasks, "_MEMO_WORDS", 40)
    monkeypatch.setattr(tasks, "hash_strings", hash_of)
    cache = tasks.WordCache(lambda words: words.cast(pa.string()))
    rng = np.random.default_rng(0)
    for size in (0, 1, 30, 0, 200, 5, 200):
        words = pa.array(
            ["w" * length for length in rng.integers(60, size=size)], pa.string()
        )
        assert cache(words) == words
