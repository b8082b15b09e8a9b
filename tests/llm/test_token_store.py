from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from riskloom.llm.batch_encoding import word_encoder
from riskloom.llm.grammar import Grammar
from riskloom.llm.token_store import TokenStore
from riskloom.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    generate_text,
    make_table,
    values,
)

WORD_BPE = resolve_tokenizer_path("word_bpe_49k.json")
BYTE_BPE = resolve_tokenizer_path("byte_bpe_50k.json")


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 3), max_size=60), st.integers(1, 12), st.data())
def test_deserialized_grammar_expands_any_range_to_original_ids(pattern, repeats, data):
    ids = np.array(pattern * repeats, "<u4")
    grammar = Grammar.from_fields(Grammar.compress(ids).to_fields())
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("ids", [np.tile(np.arange(500), 40), np.full(20_000, 9)])
def test_compresses_repeated_sequences_into_nested_rules(ids):
    grammar = Grammar.compress(ids)
    assert len(grammar.sequence) + 3 * len(grammar.rules) < len(ids) / 10
    assert grammar.rules.max() >= grammar.n_terminals


@pytest.mark.parametrize("added", [[], ["ba"]])
def test_word_encoder_matches_full_text_encoding(added):
    tokenizer = Tokenizer.from_file(str(WORD_BPE))
    tokenizer.add_tokens(added)
    encode = word_encoder(tokenizer)

    @settings(max_examples=150, deadline=None, database=None)
    @given(
        st.lists(
            st.text(
                st.sampled_from("abeΣİß .,'s\n") | st.characters(max_codepoint=0x52F)
            ),
            min_size=1,
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encode(pa.array(texts))
        actual = pa.ListArray.from_arrays(offsets, ids).to_pylist()
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_tokenizer()


@pytest.mark.parametrize("path, by_word", [(WORD_BPE, True), (BYTE_BPE, False)])
def test_token_stream_round_trips_in_doc_id_order(
    spark, configure, tmp_path, path, by_word
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(60_000, 0),
        *(generate_text(40, seed % 9) for seed in range(60)),
    ]
    docs = make_table(
        spark, "doc_id long, text string", reversed(list(enumerate(texts, -3)))
    )
    store = TokenStore(spark, tmp_path / "tokens").write(
        docs, path, 1, by_word, shard_bytes=700
    )

    tokenizer = Tokenizer.from_file(str(path))
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    _, starts, counts, buffers = zip(
        *values(store.read_documents(), "doc_id", "start", "n_tokens", "token_ids")
    )
    assert [np.frombuffer(buffer, "<u4").tolist() for buffer in buffers] == expected
    assert list(counts) == list(map(len, expected)) and list(starts) == list(
        accumulate(counts[:-1], initial=0)
    )

    stream = list(chain.from_iterable(expected))
    for start, stop in [
        (5, 6),
        (1_000, len(stream) - 900),
        (len(stream) - 2, len(stream) + 5),
    ]:
        chunks = values(store.read_range(start, stop), "start", "token_ids")
        assert (
            np.frombuffer(b"".join(chunk for _, chunk in chunks), "<u4").tolist()
            == stream[start:stop]
        )


def test_handles_edge_cases_and_empty_input(spark, tmp_path):
    docs = make_edge_case_documents(spark, "hello world", "part", "offset", "start")
    stored_df = (
        TokenStore(spark, tmp_path / "odd")
        .write(docs, WORD_BPE, 1, by_word=True)
        .read_documents()
    )
    assert values(stored_df, "start", "doc_id", "n_tokens") == [
        (0, None, 3),
        (3, 1, 3),
        (6, 1, 3),
        (9, 2, 1),
        (10, 3, 1),
    ]
    assert (
        TokenStore(spark, tmp_path / "none")
        .write(docs.limit(0), WORD_BPE, 1)
        .read_documents()
        .isEmpty()
    )


def test_rejects_overwriting_existing_directory_and_reading_incomplete_store(
    spark, tmp_path
):
    with pytest.raises(AnalysisException):
        TokenStore(spark, tmp_path).write(
            make_edge_case_documents(spark, "x"), WORD_BPE, 1
        )
    with pytest.raises(FileNotFoundError):
        TokenStore(spark, tmp_path).read_documents()
