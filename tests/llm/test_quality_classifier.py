from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.quality_classifier import Network, QualityClassifier
from riskloom.llm.word_vectors import learn_word_vectors, extract_terms
from tests.llm.corpus import (
    make_documents,
    generate_words,
    make_edge_case_documents,
    generate_text,
    make_table,
    values,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(seed: int) -> str:
    """Generate synthetic low-quality text with excessive symbols or repetition."""
    words = generate_words(80, seed)
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        f"{words[0]} " * 80,
    ][seed % 4]


def test_words_with_same_context_have_same_vector(spark):
    texts = [
        "the hungry cat eats fish",
        "the hungry dog eats fish",
        "prices rose sharply in march",
        "alone",
    ]
    vectors = learn_word_vectors(make_documents(spark, texts))
    cat, dog, sharply, alone = vectors[
        extract_terms(pa.array(["cat dog sharply alone"]))[0][0]
    ]
    assert cat @ dog == pytest.approx(1) and cat @ sharply < 0.5 and not alone.any()
    assert (
        learn_word_vectors(make_documents(spark, texts[::-1]).coalesce(1)) == vectors
    ).all()


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(1_000, 2))
    labels = features.prod(axis=1) > 0
    network = Network.fit(features[:700], labels[:700], seed=0)
    assert ((network.probabilities(features[700:]) > 0.5) == labels[700:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8_000, 2))
    labels = rng.random(len(features)) < 1 / (1 + np.exp(-2 * features[:, 0]))
    network = Network.fit(features[:4_000], labels[:4_000], seed=0)
    overconfident = replace(
        network,
        layers=[*network.layers[:2], *(4 * layer for layer in network.layers[2:])],
    )
    assert overconfident.calibrated(
        features[4_000:], labels[4_000:]
    ).temperature == pytest.approx(4, rel=0.15)


def test_predicts_quality_of_unlabelled_documents(spark):
    is_good = [i % 3 > 0 for i in range(600)] + [True, False]
    texts = [
        generate_text(80, i) if is_good[i] else make_low_quality_text(i)
        for i in range(600)
    ]
    docs = make_documents(
        spark,
        [
            *texts,
            generate_text(100_000, 1),
            f"{generate_text(80, 1)} {make_low_quality_text(2) * 500}",
        ],
    )
    labels = make_table(
        spark, LABELS_SCHEMA, ((i, int(is_good[i])) for i in range(400))
    )
    scores = values(
        QualityClassifier.fit(docs, labels, max_training_rows=300).score(docs),
        "doc_id",
        "score",
    )
    is_correct = [(score > 0.5) == is_good[doc_id] for doc_id, score in scores[400:]]
    assert np.mean(is_correct) > 0.97 and all(is_correct[-2:])


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(
        spark, generate_text(30, 0), "score", "features", "good", "draw", "quality"
    )
    labels = make_table(
        spark, LABELS_SCHEMA, [(1, 1), (1, 0), (2, 0), (3, None), (None, 1), (9, 0)]
    )
    classifier = QualityClassifier.fit(docs, labels)
    first, duplicate, null_text, empty, null_id = (
        score for _, score in values(classifier.score(docs), "doc_id", "score")
    )
    assert [duplicate, null_id, null_text] == pytest.approx(
        [first, first, empty]
    ) and 0 <= empty < 0.5 < first <= 1
    assert classifier.score(docs.limit(0)).isEmpty()
    assert (
        values(QualityClassifier.fit(docs.limit(0), labels).score(docs), "score")
        == [(0.5,)] * 5
    )
