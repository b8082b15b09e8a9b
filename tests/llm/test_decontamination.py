import random
import re
from itertools import combinations

import pytest

from riskloom.llm.decontamination import SeedScheme, find_overlaps, flag_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    generate_words,
    make_edge_case_documents,
    generate_text,
    make_table,
    values,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_overlaps(texts: list, items: list, scheme: SeedScheme) -> set:
    overlaps = set()
    for doc_id, doc_tokens in enumerate(
        re.findall(r"\w+", text.lower()) for text in texts
    ):
        for item_id, item_tokens in enumerate(item.split() for item in items):
            width = min(scheme.window, len(item_tokens))
            max_mismatches = scheme.tolerance(width)
            for doc_start in range(len(doc_tokens) - width + 1):
                for item_start in range(len(item_tokens) - width + 1):
                    if (
                        sum(
                            doc_tokens[doc_start + i] != item_tokens[item_start + i]
                            for i in range(width)
                        )
                        <= max_mismatches
                    ):
                        overlaps.add((doc_id, item_id, doc_start, doc_start + width))
    return overlaps


@pytest.mark.parametrize("scheme", [SeedScheme(), SeedScheme(11, 3, ("1101",))])
def test_find_overlaps_matches_brute_force(spark, scheme):
    rng = random.Random(0)
    items = [generate_text(length, length) for length in (3, 7, 9, 12, 13, 14, 40)]
    texts = []
    for seed in range(120):
        words = rng.choice(items).split()[rng.choice([0, 0, 0, 1, 2]) :]
        leaked_text = replace_words(
            words, rng.sample(range(len(words)), rng.randint(0, len(words) // 3))
        )
        texts.append(
            f"{generate_text(seed % 3 * 4, 100 + seed)} {leaked_text.upper().replace(' ', ', ', 2)} {generate_text(seed % 2, seed)}"
        )
    overlaps = find_overlaps(
        make_documents(spark, texts),
        make_table(spark, ITEMS_SCHEMA, enumerate(items)),
        scheme,
    )
    expected = reference_overlaps(texts, items, scheme)
    assert (
        len(expected) > 100
        and set(values(overlaps, "doc_id", "item_id", "start", "end")) == expected
    )


def test_detects_overlap_with_any_two_substitutions(spark):
    words = generate_words(13, 0)
    texts = [
        replace_words(words, positions) for positions in combinations(range(13), 2)
    ]
    flags = flag_contamination(
        make_documents(spark, texts),
        make_table(spark, ITEMS_SCHEMA, [(7, " ".join(words))]),
    )
    assert set(values(flags, "contaminated", "n_overlap_tokens", "item_id")) == {
        (True, 13, 7)
    }


def test_flags_overlap_at_end_of_long_document_without_false_positives(spark):
    item = generate_text(30, 0)
    benchmark = make_table(
        spark, ITEMS_SCHEMA, [(5, item), (4, item), (4, item), (6, None), (8, "")]
    )
    docs = make_documents(
        spark,
        [
            f"{generate_text(150_000, 1)} {item}",
            generate_text(500, 2),
            *EDGE_CASE_TEXTS,
        ],
    )
    flags = flag_contamination(docs, benchmark)
    actual = values(flags, "doc_id", "contaminated", "n_overlap_tokens", "item_id")
    assert actual[0] == (0, True, 30, 4) and {row[1:] for row in actual[1:]} == {
        (False, 0, None)
    }


def test_handles_edge_case_rows_and_empty_inputs(spark):
    docs = make_edge_case_documents(
        spark,
        generate_text(20, 0),
        "item_id",
        "seed",
        "at",
        "tokens",
        "row_key",
        "contaminated",
    )
    benchmark = make_table(
        spark,
        f"{ITEMS_SCHEMA}, doc_id long, seed long",
        [(None, generate_text(20, 0), 1, 1)],
    )
    expected = [(1, True), (1, True), (2, False), (3, False), (None, True)]
    assert (
        values(flag_contamination(docs, benchmark), "doc_id", "contaminated")
        == expected
    )
    assert (
        values(flag_contamination(docs, benchmark.limit(0)), "contaminated")
        == [(False,)] * 5
    )
    assert flag_contamination(docs.limit(0), benchmark).isEmpty()


def test_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="can miss"):
        SeedScheme(masks=("111111",))
