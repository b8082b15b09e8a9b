"""Brute-force reference implementations used to verify the library's results."""

import math
from functools import cache
from itertools import combinations

from riskloom.feature_spec import FEATURE_NAMES


def average_precision(scores, labels) -> float:
    rows = list(zip(scores, labels))
    labels_by_threshold = (
        [label for score, label in rows if score >= threshold]
        for threshold, is_fraud in rows
        if is_fraud
    )
    return sum(
        sum(flagged_labels) / len(flagged_labels)
        for flagged_labels in labels_by_threshold
    ) / sum(label for _, label in rows)


def reference_margin(
    artifact: dict, feature_values: dict, known_features=FEATURE_NAMES
) -> float:
    """Compute the margin given ``known_features``, marginalizing the others by a cover-weighted average."""

    def evaluate_node(tree: list[dict], node_index: int) -> float:
        node = tree[node_index]
        if "leaf" in node:
            return node["leaf"]
        if node["feature"] in known_features:
            value = feature_values[node["feature"]]
            return evaluate_node(
                tree,
                (
                    node["right"]
                    if value is not None and value >= node["split"]
                    else node["left"]
                ),
            )
        children = [node["left"], node["right"]]
        return sum(evaluate_node(tree, c) * tree[c]["cover"] for c in children) / sum(
            tree[c]["cover"] for c in children
        )

    return artifact["base_margin"] + sum(
        evaluate_node(tree, 0) for tree in artifact["trees"]
    )


def reference_probability(artifact: dict, feature_values: dict) -> float:
    return 1 / (1 + math.exp(-reference_margin(artifact, feature_values)))


def reference_shapley_values(artifact: dict, feature_values: dict) -> list[float]:
    """Compute exact Shapley values by enumerating all 256 feature subsets."""
    subset_margin = cache(
        lambda known_features: reference_margin(
            artifact, feature_values, known_features
        )
    )
    n_features = len(FEATURE_NAMES)
    return [
        sum(
            (
                subset_margin(frozenset({*subset, feature}))
                - subset_margin(frozenset(subset))
            )
            / (n_features * math.comb(n_features - 1, size))
            for size in range(n_features)
            for subset in combinations(set(FEATURE_NAMES) - {feature}, size)
        )
        for feature in FEATURE_NAMES
    ]
