import math

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.language_id import (
    Lattice,
    PieceTrie,
    fit_language_model,
    predict_languages,
)
from riskloom.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    make_documents,
    generate_words,
    make_edge_case_documents,
    make_table,
    values,
)

RANKS = resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
# Synthetic languages. The first two have identical letter frequencies, so only longer tokens distinguish them.
SYLLABLES = {
    "ta": "the ing and".split(),
    "tb": "hen dat gin".split(),
    "tc": "при вет мир 日本".split(),
}


def enumerate_tokenizations(word: bytes, pieces: list[bytes]) -> list[list[int]]:
    if not word:
        return [[]]
    prefix_ids = [i for i, piece in enumerate(pieces) if word.startswith(piece)]
    return [
        [i, *rest]
        for i in prefix_ids
        for rest in enumerate_tokenizations(word[len(pieces[i]) :], pieces)
    ]


def test_forward_backward_matches_brute_force_enumeration():
    pieces = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aa", b"aba", b" abab", b"bbbb"]
    words = ["a", "abab", "bbbbb", "aabaaba", "b"]
    counts = np.array([3, 1, 2, 5, 1])
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(pieces)), size=2).T
    lattice = Lattice(PieceTrie(pieces), pa.array(words))

    likelihoods, expected = [], np.zeros(len(pieces))
    for word, count in zip(words, counts):
        tokenizations = enumerate_tokenizations(f" {word}".encode(), pieces)
        likelihoods.append(
            sum(probabilities[piece_ids].prod(axis=0) for piece_ids in tokenizations)
        )
        for piece_ids in tokenizations:
            np.add.at(
                expected,
                piece_ids,
                count * math.prod(probabilities[piece_ids, 0]) / likelihoods[-1][0],
            )
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(
        np.log(probabilities[:, 0]), counts
    ) == pytest.approx(expected)


def test_predicts_language_of_unseen_texts(spark):
    def make_text(language: str, length: int, seed: int) -> str:
        return " ".join(generate_words(length, seed, SYLLABLES[language]))

    train_rows = [
        (make_text(language, 30, seed), language)
        for language in SYLLABLES
        for seed in range(10)
    ]
    train_rows += [("zzz", None), (None, "ta")]
    model = fit_language_model(
        make_table(spark, "text string, lang string", train_rows), RANKS
    )
    cases = [
        (make_text(language, 3, seed), language)
        for language in SYLLABLES
        for seed in range(50, 70)
    ]
    cases += [
        (make_text("tc", 9, 0).upper() + "!!!", "tc"),
        (f"{make_text('ta', 40_000, 1)} {make_text('tb', 120_000, 1)}", "tb"),
        (make_text("tb", 20_000, 2).replace(" ", ""), "tb"),
        *((text, "und") for text in (None, "", " 12 + 3 … 🙂")),
    ]
    docs = make_documents(spark, [text for text, _ in cases])
    actual = values(predict_languages(docs, model), "doc_id", "lang_pred", "score")
    assert [language for _, language, _ in actual] == [
        language for _, language in cases
    ]
    assert all(
        score == 0 if language == "und" else 0.9 < score <= 1
        for _, language, score in actual
    )


def test_handles_ties_edge_cases_and_empty_input(spark):
    tied_df = make_table(
        spark,
        "text string, lang string, word long, count long",
        [("same", "b", 1, 1), ("same", "a", 1, 1)],
    )
    model = fit_language_model(tied_df, RANKS, iterations=1)
    docs = make_edge_case_documents(spark, "same", "lang", "score")
    tie = ("a", pytest.approx(0.5))
    expected = [(1, *tie), (1, *tie), (2, "und", 0), (3, "und", 0), (None, *tie)]
    assert (
        values(predict_languages(docs, model), "doc_id", "lang_pred", "score")
        == expected
    )
    assert predict_languages(docs.limit(0), model).isEmpty()
    untrained_model = fit_language_model(tied_df.limit(0), RANKS, iterations=1)
    assert (
        values(predict_languages(docs, untrained_model), "lang_pred") == [("und",)] * 5
    )
