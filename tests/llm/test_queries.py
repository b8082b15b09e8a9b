"""Tests for the predefined corpus queries against the shared test tables."""

import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from riskloom.llm import queries
from riskloom.llm.vocabulary import resolve_tokenizer_path
from tests.builders import collect_by_key
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def docs(medium_tables) -> dict[int, dict]:
    """Return documents left-joined to their labels, keyed by doc_id."""
    documents, labels = (
        pq.read_table(f"{medium_tables}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return {
        row["doc_id"]: row
        for row in documents.join(labels, "doc_id").sort_by("doc_id").to_pylist()
    }


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.deduplicated_lines, queries.DEDUPLICATED_LINES_SQL),
    ],
    ids=["near_duplicate_groups", "deduplicated_lines"],
)
def test_query_matches_reference_sql(spark, medium_tables, query, sql):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{medium_tables}/documents.parquet'"
        )
        assert_same_rows(
            collect_rows(query(spark, medium_tables)),
            conn.sql(sql).to_arrow_table().to_pylist(),
        )


def test_quality_verdicts_match_labels(spark, medium_tables, docs):
    verdicts = collect_by_key(queries.quality_verdicts(spark, medium_tables), "doc_id")
    eval_ids = [
        doc_id
        for doc_id, doc in docs.items()
        if doc["quality"] is not None and not verdicts[doc_id]["base_failed"]
    ]
    assert verdicts.keys() == docs.keys()
    assert (
        np.mean(
            [verdicts[doc_id]["kept"] == docs[doc_id]["quality"] for doc_id in eval_ids]
        )
        > 0.98
    )


def test_predicts_language_of_held_out_documents(spark, medium_tables, docs):
    predictions = collect_by_key(
        queries.predicted_languages(spark, medium_tables), "doc_id"
    )
    held_out_ids = [doc_id for doc_id in docs if predictions[doc_id]["held_out"]]
    assert held_out_ids == [
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    assert (
        np.mean(
            [
                predictions[doc_id]["lang_pred"] == docs[doc_id]["lang"]
                for doc_id in held_out_ids
            ]
        )
        > 0.95
    )


def test_predicts_quality_of_held_out_documents(spark, medium_tables, docs):
    scores = collect_by_key(queries.quality_scores(spark, medium_tables), "doc_id")
    held_out_ids = [
        doc_id
        for doc_id, doc in docs.items()
        if scores[doc_id]["held_out"] and doc["quality"] is not None
    ]
    assert (
        np.mean(
            [
                scores[doc_id]["predicted"] == docs[doc_id]["quality"]
                for doc_id in held_out_ids
            ]
        )
        > 0.95
    )


def test_contamination_flags_match_benchmark_ngram_overlap(spark, medium_tables, docs):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *map(
            extract_ngrams,
            pq.read_table(f"{medium_tables}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    expected = {
        doc_id: not benchmark_ngrams.isdisjoint(extract_ngrams(doc["text"]))
        for doc_id, doc in docs.items()
    }
    flags = queries.benchmark_contamination(spark, medium_tables).select(
        "doc_id", "contaminated"
    )
    assert dict(flags.collect()) == expected and any(expected.values())


def test_stored_token_stream_matches_reference_tokenizer(spark, medium_tables, docs):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("word_bpe_49k.json")))
    expected = []
    start = 0
    for doc_id, doc in docs.items():
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(queries.stored_token_stream(spark, medium_tables).collect()) == expected
    )
