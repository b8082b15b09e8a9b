import random
from fractions import Fraction
from itertools import combinations

import pytest

from riskloom.llm.jaccard_join import JaccardJoin
from riskloom.llm.shingle_profiles import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    lowercase_ascii,
    make_documents,
    replace_words,
    generate_words,
    make_edge_case_documents,
    generate_text,
    make_table,
    values,
    words_of,
)


def reference_jaccard_join(
    texts: list, similarity: SimilarityConfig
) -> tuple[list, list, list]:
    """Compute connected components, membership and links between representatives by comparing all pairs."""
    shingle_sets, width = [], similarity.width
    for words in (words_of(lowercase_ascii(text)) for text in texts):
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(1, len(words) - width + 1))
                if words
            }
        )
    representatives = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    roots, links = list(range(len(texts))), []
    for left, right in combinations(range(len(texts)), 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        union_size = len(shingle_sets[left] | shingle_sets[right])
        if intersection_size and intersection_size >= similarity.threshold * union_size:
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = [min_root if root == max_root else root for root in roots]
            links += [(left, right, intersection_size / union_size)] * (
                representatives[left] == left and representatives[right] == right
            )
    return (
        [
            (doc_id, len(shingles), roots[doc_id])
            for doc_id, shingles in enumerate(shingle_sets)
        ],
        list(enumerate(representatives)),
        links,
    )


def make_overlapping_texts() -> list:
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "TWO words", "two  WORDS ", "É", "é"]
    for cluster_id, cluster_size in enumerate([2, 3, 5, 8, 60]):
        words = generate_words(rng.randint(60, 130), cluster_id)
        for _ in range(cluster_size):
            positions = rng.sample(range(len(words)), rng.randint(0, 3))
            texts.append(
                replace_words(
                    words[: len(words) - rng.randint(0, 9)],
                    positions,
                    rng.choice("xyz"),
                )
            )
    chain_words = [f"c{n}" for n in range(400)]
    boilerplate = generate_text(80, 50)
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)]
    texts += [
        f"{boilerplate} {generate_text(rng.randint(3, 25), 60 + n)}" for n in range(40)
    ]
    # Shingle set sizes 100, 80 and 63: one pair exactly at the threshold and one just below it.
    texts += [" ".join(f"t{n}" for n in range(length)) for length in (104, 84, 67)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity, sizes",
    [
        (SimilarityConfig(), {}),
        (SimilarityConfig(), {"block_sets": 8, "chunk_bytes": 9_000}),
        (SimilarityConfig(Fraction(9, 10), 2), {"block_sets": 2}),
    ],
)
def test_jaccard_join_matches_brute_force(spark, similarity, sizes):
    texts = make_overlapping_texts()
    components, membership, links = reference_jaccard_join(texts, similarity)
    join = JaccardJoin.of(make_documents(spark, texts), similarity, **sizes)
    assert (
        values(join.components(), "doc_id", "n_shingles", "component_id") == components
    )
    assert values(join.membership(), "doc_id", "representative_id") == membership
    assert values(join.links(), "doc_id", "other_id", "jaccard") == links
    edges = {frozenset(link[:2]) for link in links} | {
        frozenset([doc_id]) for doc_id, n_shingles, _ in components if n_shingles
    }
    degrees = [
        sum(
            {rep_id, other_rep_id} in edges
            for other_id, other_rep_id in membership
            if other_id != doc_id
        )
        for doc_id, rep_id in membership
    ]
    assert values(join.link_counts(), "doc_id", "n_links") == list(enumerate(degrees))


def test_distinct_sets_with_same_prefix_and_size_share_group_key(spark):
    join = JaccardJoin.of(
        make_documents(spark, [f"{generate_text(100, 0)} own{n}" for n in range(9)])
    )
    assert (
        join.sets.count() == 9 and join.sets.select("group_key").distinct().count() == 1
    )


def test_long_texts_are_not_truncated_and_duplicate_ids_do_not_create_links(spark):
    words = [f"w{n}" for n in range(150_000)]
    rows = [
        (5, replace_words(words, ())),
        (6, replace_words(words, {9, 149_000})),
        (5, replace_words(words, range(100_000, 150_000))),
    ]
    components = JaccardJoin.of(
        make_table(spark, "doc_id long, text string", [*rows, (4, rows[2][1])])
    ).components()
    expected = [(4, 4, True), (5, 4, False), (5, 5, True), (6, 5, False)]
    assert values(components, "doc_id", "component_id", "is_first") == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(
        spark, "a b c d e f", "size", "chunk", "row_key", "component_id"
    )
    actual = values(
        JaccardJoin.of(docs).components(), "doc_id", "n_shingles", "component_id"
    )
    assert actual == [(1, 2, 1), (1, 2, 1), (2, 0, 2), (3, 0, 3), (None, 2, 1)]
    assert JaccardJoin.of(docs.limit(0)).components().isEmpty()
