"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

Cutoffs are chosen by Learn then Test (Angelopoulos et al., 2021). The candidates are fixed in
advance, so all labelled documents serve as the holdout. Only built-in Spark SQL functions are used.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.barrier import evaluate_once
from riskloom.llm.documents import WORD_PATTERN, doc_id, row_key, sanitized_text
from riskloom.operators.skew import join_aggregate
from riskloom.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document when the ratio of two ``compute_quality_signals`` columns exceeds the chosen cutoff."""

    name: str
    counted: str
    per: str
    candidates: tuple[float, ...]

    def ratio(self) -> Column:
        return F.try_divide(self.counted, self.per)


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", (0.02, 0.05, 0.1, 0.2, 0.5, 1.0)),
    QualityRule(
        "long_words", "word_chars", "n_words", (7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0)
    ),
    QualityRule(
        "duplicate_lines", "n_dup_lines", "n_lines", (0.2, 0.3, 0.4, 0.5, 0.7, 0.9)
    ),
    QualityRule(
        "repeated_words", "n_repeat_words", "n_words", (0.1, 0.2, 0.3, 0.4, 0.45)
    ),
)


@dataclass(frozen=True)
class RiskBudget:
    """Bounds each stratum's false rejection rate at ``false_rejection``, with probability ``confidence``.

    The bound holds simultaneously for all strata, among documents that pass the base checks, provided
    the labelled documents are a random sample. Strata with fewer than ``min_good_labels`` good labels
    are pooled, and the bound then applies to the pool. When choosing among certified cutoffs, rejecting
    one good document costs as much as keeping ``rejection_cost`` bad ones.
    """

    false_rejection: float = 0.1
    confidence: float = 0.95
    min_good_labels: int = 250
    rejection_cost: float = 20.0

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "false_rejection must lie in (0, 1) and confidence in (0.5, 1)"
            )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    budget: RiskBudget = RiskBudget(),
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Return each row's quality signals, its ``failed_rules`` and a ``kept`` flag.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good). Null labels are ignored, and a document with
    conflicting labels counts as good. Null or unlabelled strata use the pooled cutoffs. If no cutoff is
    certified, for example when there are no labels, only the base checks apply. A ratio equal to
    its cutoff passes. Null and empty texts have no words and fail the base checks.
    """
    signals = materialize(
        compute_quality_signals(
            docs, F.col(stratum).cast("string").alias("stratum"), row_key()
        )
    )
    cutoffs = materialize(
        choose_cutoffs(certify_cutoffs(signals, labels, budget, rules), budget)
    )
    pooled_row = cutoffs.filter(F.isnull("stratum")).first()
    pooled_cutoffs = pooled_row["cutoffs"] if pooled_row else {}

    def check_rule(rule: QualityRule) -> Column:
        cutoff_map = F.col("cutoffs")
        cutoff = F.when(
            cutoff_map.isNull(), F.lit(pooled_cutoffs.get(rule.name))
        ).otherwise(cutoff_map[rule.name])
        return F.when(rule.ratio() > cutoff, rule.name)

    results = signals.join(cutoffs, "stratum", "left")
    results = results.select(
        *signals.columns,
        F.array_compact(F.array(*map(check_rule, rules))).alias("failed_rules")
    )
    return results.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def compute_quality_signals(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return counts over each full text, a ``base_failed`` flag and the ``passthrough_cols``.

    Words are delimited by ASCII whitespace, and only lines containing a word are counted.
    ``n_repeat_words`` is the number of words covered by a trigram that occurs more than once in the
    text. The cost for n words is one O(n log n) sort, so this scales to very long texts.
    """
    texts = docs.select(
        doc_id(), F.struct(*passthrough_cols).alias("carried"), sanitized_text()
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = texts.select(
        "*",
        lines.alias("lines"),
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words"),
    )
    counts = tokenized.select(
        "doc_id",
        "carried",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(_SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        evaluate_once(_word_ngrams(F.col("words"))).alias("windows"),
    )
    with_sorted_ngrams = counts.withColumn(
        "ordered", evaluate_once(_sort_ngrams_if_repeated(F.col("windows")))
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    return (
        with_sorted_ngrams.withColumn(
            "n_repeat_words",
            _count_words_in_repeated_ngrams(F.col("ordered")).cast("long"),
        )
        .withColumn(
            "base_failed",
            (n_words < MIN_WORDS)
            | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
        )
        .select("*", "carried.*")
        .drop("carried", "windows", "ordered")
    )


def _word_ngrams(words: Column) -> Column:
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_NGRAM_SIZE - 1), F.lit(0))
    )
    return F.transform(
        first_words,
        lambda word, i: F.concat_ws(
            " ", word, *(words[i + n] for n in range(1, _NGRAM_SIZE))
        ),
    )


def _sort_ngrams_if_repeated(ngrams: Column) -> Column:
    indexed = F.transform(
        ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("at"))
    )
    return F.when(
        F.size(F.array_distinct(ngrams)) < F.size(ngrams), F.sort_array(indexed)
    ).otherwise(F.array())


def _count_words_in_repeated_ngrams(sorted_ngrams: Column) -> Column:
    def is_duplicate(entry: Column, i: Column) -> Column:
        return entry["window"].isin(
            F.get(sorted_ngrams, i - 1)["window"], F.get(sorted_ngrams, i + 1)["window"]
        )

    positions = F.transform(
        F.filter(sorted_ngrams, is_duplicate)["at"],
        lambda i: F.sequence(i, i + _NGRAM_SIZE - 1),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def certify_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    budget: RiskBudget,
    rules: Sequence[QualityRule],
) -> DataFrame:
    """Return holdout counts, a ``p_value`` and a ``certified`` flag per stratum, rule and candidate cutoff.

    Each rule gets an equal share of the false rejection budget. A cutoff is certified when the
    exact (Clopper-Pearson) upper bound on its false rejection rate is within that share. The
    significance level is Bonferroni-corrected across strata and rules. A rule's candidates are nested,
    so they form a fixed sequence of tests and need no further correction. The pooled stratum is null.
    """
    doc_labels = (
        labels.groupBy(doc_id())
        .agg(F.bool_or(F.col("quality") == 1).alias("good"))
        .dropna()
    )
    holdout = join_aggregate(
        signals.filter(~F.col("base_failed")), doc_labels, "doc_id", "inner"
    ).distinct()
    candidates = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(float(cutoff)).alias("cutoff"),
            (rule.ratio() > cutoff).alias("out"),
        )
        for rule in rules
        for cutoff in rule.candidates
    ]
    is_good, is_rejected = F.col("good"), F.col("out")
    conditions = {
        "n_good": is_good,
        "good_rejected": is_good & is_rejected,
        "bad_rejected": ~is_good & is_rejected,
    }
    cutoff_stats = materialize(
        holdout.select("stratum", "good", F.inline(F.array(*candidates)))
        .groupBy("stratum", "rule", "cutoff")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumn(
            "stratum",
            F.when(F.col("n_good") >= budget.min_good_labels, F.col("stratum")),
        )
        .groupBy("stratum", "rule", "cutoff")
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )
    n_strata = max(1, cutoff_stats.count() // len(candidates))
    alpha = (1 - budget.confidence) / (n_strata * len(rules))
    rule_budget = budget.false_rejection / len(rules)
    n_rejected = F.col("good_rejected")
    n_good = F.col("n_good")
    # At or above the mean, the CDF is at least 0.5, so the test can never be significant.
    p_value = F.when(
        n_rejected < rule_budget * n_good, binomial_cdf(n_rejected, n_good, rule_budget)
    ).otherwise(1.0)
    return cutoff_stats.withColumn("p_value", p_value).withColumn(
        "certified", F.col("p_value") <= alpha
    )


def binomial_cdf(successes: Column, trials: Column, rate: float) -> Column:
    """Return the binomial probability P(X <= ``successes``), summed in log space to avoid underflow."""

    def add_term(acc: Column, count: Column) -> Column:
        term = (
            acc["term"]
            + F.log((trials - count + 1) / count)
            + math.log(rate / (1 - rate))
        )
        total = F.greatest(term, acc["total"]) + F.log1p(
            F.exp(-F.abs(term - acc["total"]))
        )
        return F.struct(term.alias("term"), total.alias("total"))

    log_prob_zero = trials * math.log1p(-rate)
    counts = F.when(successes > 0, F.sequence(F.lit(1), successes)).otherwise(F.array())
    initial = F.struct(log_prob_zero, log_prob_zero).cast(
        "struct<term: double, total: double>"
    )
    return F.exp(F.aggregate(counts, initial, add_term)["total"])


def choose_cutoffs(cutoff_stats: DataFrame, budget: RiskBudget) -> DataFrame:
    """Return a ``cutoffs`` map per stratum, holding each rule's certified cutoff with the highest net gain.

    Ties go to the most permissive cutoff. Rules without a positive gain at any certified cutoff are omitted.
    """
    gain = F.col("bad_rejected") - budget.rejection_cost * F.col("good_rejected")
    best_cutoff = F.max(
        F.when(F.col("certified") & (gain > 0), F.struct(gain, "cutoff"))
    )["cutoff"]
    rule_cutoffs = cutoff_stats.groupBy("stratum", "rule").agg(
        best_cutoff.alias("cutoff")
    )
    entries = F.collect_list(F.when(F.isnotnull("cutoff"), F.struct("rule", "cutoff")))
    return rule_cutoffs.groupBy("stratum").agg(
        F.map_from_entries(entries).alias("cutoffs")
    )
