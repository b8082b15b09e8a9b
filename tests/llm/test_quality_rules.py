import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from riskloom.llm.quality_rules import (
    RiskBudget,
    QualityRule,
    apply_quality_rules,
    binomial_cdf,
    certify_cutoffs,
    choose_cutoffs,
    compute_quality_signals,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    make_table,
    values,
    words_of,
)

LABELS_SCHEMA = "doc_id long, quality int"


def reference_quality_stats(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_quality_signals_match_reference(spark):
    rng = random.Random(0)
    noisy_texts = [
        "".join(rng.choices(["a", "B", "#|", " ", " ", "\n"], k=rng.randint(1, 400)))
        for _ in range(40)
    ]
    half_repeated = " ".join(
        [*(f"w{i}" for i in range(26)), *(f"r{i % 13}" for i in range(26))]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *noisy_texts,
        "a a a",
        "a a a a",
        "x\n \nx\n \nx ",
        half_repeated,
        generate_text(60_000, 1) * 2,
    ]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = values(compute_quality_signals(make_documents(spark, texts)), *columns)
    assert actual == [
        (i, *reference_quality_stats(text)) for i, text in enumerate(texts)
    ]


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 300), (3, 300), (40, 2_000), (700, 32_000)]
    rate = Fraction(1, 40)
    cdf_df = make_table(spark, "k long, n long", cases).withColumn(
        "p", binomial_cdf(F.col("k"), F.col("n"), float(rate))
    )
    for k, n, actual in cdf_df.collect():
        exact = Fraction(
            sum(math.comb(n, i) * 39 ** (k - i) for i in range(k + 1)) * 39 ** (n - k),
            40**n,
        )
        assert actual == pytest.approx(float(exact), rel=1e-8)


def test_false_rejection_bound_holds_for_all_strata_simultaneously(spark):
    # The ratio is uniform on [0, 1] for good documents, so the true false rejection rate at cutoff c is 1 - c.
    rng = random.Random(1)
    rule = QualityRule("r", "count", "total", tuple(i / 100 for i in range(70, 100)))
    rows = [
        (i, int(i >= 8_000), f"s{i % 40}", rng.random(), 1.0, False)
        for i in range(28_000)
    ]
    signals = make_table(
        spark,
        f"{LABELS_SCHEMA}, stratum string, count double, total double, base_failed boolean",
        rows,
    )
    budget = RiskBudget(false_rejection=0.1, rejection_cost=0)
    cutoffs_df = choose_cutoffs(
        certify_cutoffs(signals, signals, budget, [rule]), budget
    )
    rejection_rates = [1 - cutoffs["r"] for _, cutoffs in cutoffs_df.collect()]
    assert (
        len(rejection_rates) == 40
        and 0.02 < min(rejection_rates)
        and max(rejection_rates) <= 0.1
    )


def test_uses_per_stratum_cutoffs_and_pools_small_strata(spark):
    def make_text(seed: int, n_symbols: int) -> str:
        return generate_text(60, seed) + "#" * n_symbols

    labelled_cases = (
        [("prose", 0, 1)] * 260
        + [("prose", 20, 0)] * 9
        + [("code", 20, 1)] * 260
        + [("code", 70, 0)] * 9
    )
    labelled_cases += [("rare", 0, 1), (None, 0, 1)] * 130 + [("rare", 20, 0)] * 9
    unlabelled_cases = [
        ("prose", 20),
        ("code", 20),
        ("code", 70),
        ("unlabelled", 20),
        (None, 20),
        (None, 0),
    ]
    rows = [
        (i, make_text(i, n_symbols), lang)
        for i, (lang, n_symbols, *_) in enumerate(unlabelled_cases + labelled_cases)
    ]
    labels = make_table(
        spark,
        LABELS_SCHEMA,
        (
            (i, quality)
            for i, (*_, quality) in enumerate(labelled_cases, len(unlabelled_cases))
        ),
    )
    verdicts = apply_quality_rules(
        make_table(spark, "doc_id long, text string, lang string", rows), labels
    )
    kept_flags = [is_kept for _, is_kept in values(verdicts, "doc_id", "kept")]
    assert kept_flags == [False, True, False, False, False, True] + [
        quality == 1 for *_, quality in labelled_cases
    ]


def test_handles_edge_cases_and_insufficient_labels(spark):
    docs = make_edge_case_documents(
        spark,
        generate_text(60, 0) + "#" * 99,
        "lang",
        "stratum",
        "kept",
        "words",
        "n_words",
        "row_key",
    )
    labels = make_table(
        spark, LABELS_SCHEMA, [(1, 0), (1, 0), (2, None), (None, 1), (9, 1)]
    )
    expected = [(1, True), (1, True), (2, False), (3, False), (None, True)]
    assert values(apply_quality_rules(docs, labels), "doc_id", "kept") == expected
    assert apply_quality_rules(docs.limit(0), labels.limit(0)).isEmpty()
