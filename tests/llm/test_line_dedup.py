import random
from collections import Counter

import numpy as np
import pytest

from riskloom.llm.line_dedup import LineIndex, drop_frequent_lines
from riskloom.llm.perfect_hash import CountShard, PerfectHash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    lowercase_ascii,
    make_documents,
    make_edge_case_documents,
    values,
)

PARAMETRIZE_JOIN_STRATEGIES = pytest.mark.parametrize(
    "way", [{}, {"broadcast_bytes": -1, "probes_per_task": 15_000}]
)


def reference_line_dedup(texts: list, min_documents: int) -> list[tuple]:
    def normalize(line: str) -> str:
        return lowercase_ascii(line.strip(" \t\n\v\f\r"))

    doc_lines = [(text or "").split("\n") for text in texts]
    doc_counts = Counter(
        key for lines in doc_lines for key in set(map(normalize, lines)) if key
    )
    retained_lines = [
        [line for line in lines if doc_counts[normalize(line)] < min_documents]
        for lines in doc_lines
    ]
    return [
        (
            i,
            "\n".join(retained_lines[i]),
            len(lines),
            len(lines) - len(retained_lines[i]),
        )
        for i, lines in enumerate(doc_lines)
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(
        2**64, size=(count, 2), dtype=np.uint64
    )
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.index(keys)) == list(range(count))
    assert 8 * perfect_hash.bits.nbytes <= 3.5 * count + 128


def test_deserialized_shard_preserves_counts_and_returns_zero_for_unknown_keys():
    keys = np.random.default_rng(0).integers(2**64, size=(2_000, 2), dtype=np.uint64)
    shard = CountShard.from_fields(
        CountShard.build(keys[:1_000], np.arange(1, 1_001)).to_fields()
    )
    assert shard.probe(keys).tolist() == [*range(1, 1_001), *[0] * 1_000]


@PARAMETRIZE_JOIN_STRATEGIES
def test_drop_frequent_lines_matches_reference(spark, way):
    rng = random.Random(0)
    templates = ["line {}", " LINE {}\r", "\tLine {} ", "línea {}", "LÍNEA {}", "", " "]
    texts = [
        "\n".join(rng.choice(templates).format(rng.randint(0, 25)) for _ in range(8))
        for _ in range(80)
    ]
    texts += ["nine\nten\nnine"] * 9 + ["ten", *EDGE_CASE_TEXTS]
    texts.append("\n".join(f"long {i}" for i in range(100_000)) + "\nline 3")
    docs = make_documents(spark, texts)
    index = LineIndex.build(docs, keys_per_shard=20)
    assert index.n_shards > 2
    for threshold in (10, 3):
        deduped_df = drop_frequent_lines(docs, threshold, index=index, **way)
        assert values(
            deduped_df, "doc_id", "text", "n_lines", "n_dropped"
        ) == reference_line_dedup(texts, threshold)


@PARAMETRIZE_JOIN_STRATEGIES
def test_handles_edge_cases_and_empty_input(spark, way):
    docs = make_edge_case_documents(
        spark, "a\n\nb", "sender", "carried", "frequent", "n_lines", "shard"
    )
    actual = values(
        drop_frequent_lines(docs, 3, ["sender"], **way),
        "doc_id",
        "text",
        "n_lines",
        "n_dropped",
        "sender",
    )
    deduped = ("", 3, 2, "extra")
    blank = ("", 1, 0, "extra")
    assert actual == [
        (1, *deduped),
        (1, *deduped),
        (2, *blank),
        (3, *blank),
        (None, *deduped),
    ]
    assert drop_frequent_lines(docs.limit(0), **way).isEmpty()
    assert values(
        drop_frequent_lines(make_documents(spark, ["only"]), **way), "text"
    ) == [("only",)]


def test_rejects_threshold_below_index_min_count(spark):
    docs = make_documents(spark, ["a"])
    with pytest.raises(ValueError, match="cannot tell"):
        drop_frequent_lines(docs, 2, index=LineIndex.build(docs, min_count=3))
