"""Tree ensemble format used by the model registry, with vectorized inference on Arrow batches.

An artifact is ``{"base_margin": number, "trees": [[node, ...], ...]}``. Node 0 is the root of each
tree. Every node has a ``cover``, the training weight that reached it. Leaf nodes have a ``leaf``
value in log-odds. Split nodes have a ``feature``, a ``split`` threshold and the child indices
``left`` and ``right``, which must be greater than the node's own index. A value goes left if it is
missing or below the threshold.
"""

import json
import sys
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from riskloom.feature_spec import FEATURE_NAMES

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FLOAT64_MAX = np.finfo(np.float64).max


def to_feature_matrix(snapshots: pa.StructArray) -> np.ndarray:
    """Convert feature snapshots to a finite matrix of shape ``(n_features, n_rows)``.

    Missing values are replaced with the lowest float64 so that they take the left branch.
    """
    feature_matrix = np.array(
        [column.to_numpy(zero_copy_only=False) for column in snapshots.flatten()],
        np.float64,
    )
    return np.nan_to_num(feature_matrix, copy=False, nan=-_FLOAT64_MAX)


def _is_leaf(node: dict) -> bool:
    return type(node.get("leaf")) in (int, float)


class _PathCondition(NamedTuple):
    """One feature's bounds on a root-to-leaf path, and the fraction of cover that follows its splits."""

    low: float = -np.inf
    high: float = np.inf
    share: float = 1.0


class Ensemble:
    """An additive tree ensemble that predicts the log-odds of fraud."""

    def __init__(self, base_margin: float, trees: list[list[dict]]):
        self.base_margin = float(base_margin)
        self.trees = trees

    @classmethod
    def from_json(cls, artifact: str) -> "Ensemble":
        payload = json.loads(artifact)
        return cls(payload["base_margin"], payload["trees"])

    def to_json(self) -> str:
        return json.dumps(
            {"base_margin": self.base_margin, "trees": self.trees},
            separators=(",", ":"),
        )

    def first(self, num_trees: int) -> "Ensemble":
        return Ensemble(self.base_margin, self.trees[:num_trees])

    def staged_margins(self, feature_matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cumulative margins after each tree."""
        margins = np.full(feature_matrix.shape[1], self.base_margin)
        values_by_feature = dict(zip(FEATURE_NAMES, feature_matrix))
        for tree in self.trees:
            node_outputs = {}
            for index, node in reversed(list(enumerate(tree))):
                if _is_leaf(node):
                    node_outputs[index] = float(node["leaf"])
                else:
                    goes_left = values_by_feature[node["feature"]] < float(
                        node["split"]
                    )
                    node_outputs[index] = np.where(
                        goes_left,
                        node_outputs[node["left"]],
                        node_outputs[node["right"]],
                    )
            margins = margins + node_outputs[0]
            yield margins

    def margins(self, feature_matrix: np.ndarray) -> np.ndarray:
        for margins in self.staged_margins(feature_matrix):
            pass
        return margins

    @property
    def bias(self) -> float:
        """The expected margin when no feature is known (the SHAP base value)."""
        weighted_leaves = (
            leaf_value * np.prod([c.share for c in path.values()])
            for leaf_value, path in self._leaves()
        )
        return float(self.base_margin + sum(weighted_leaves))

    def contributions(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return exact Shapley values for each input row. Together with the bias, they sum to the margin.

        Implements path-dependent TreeSHAP (Lundberg, Erion and Lee, 2018). A leaf's contribution
        depends only on which path conditions a row satisfies, so it is read from a lookup table.
        """
        shap_values = np.zeros((feature_matrix.shape[1], len(FEATURE_NAMES)))
        for path, table in self._shapley_tables:
            condition_mask = np.zeros(feature_matrix.shape[1], np.uint8)
            for feature, (low, high, _) in reversed(path.items()):
                condition_mask += condition_mask
                condition_mask += (feature_matrix[feature] >= low) & (
                    feature_matrix[feature] < high
                )
            shap_values += table.take(condition_mask, axis=0)
        return shap_values

    def _leaves(self) -> Iterator[tuple[float, dict[int, _PathCondition]]]:
        for tree in self.trees:
            stack = [(tree[0], {})]
            while stack:
                node, path = stack.pop()
                if _is_leaf(node):
                    yield float(node["leaf"]), path
                    continue
                feature = FEATURE_NAMES.index(node["feature"])
                split = float(node["split"])
                left = tree[int(node["left"])]
                right = tree[int(node["right"])]
                low, high, share = path.get(feature, _PathCondition())
                share /= left["cover"] + right["cover"]
                stack.append(
                    (
                        left,
                        path
                        | {
                            feature: _PathCondition(
                                low, min(high, split), share * left["cover"]
                            )
                        },
                    )
                )
                stack.append(
                    (
                        right,
                        path
                        | {
                            feature: _PathCondition(
                                max(low, split), high, share * right["cover"]
                            )
                        },
                    )
                )

    @cached_property
    def _shapley_tables(self) -> list[tuple[dict[int, _PathCondition], np.ndarray]]:
        # A Shapley value is the integral of a feature's marginal effect over the probability that each
        # other feature is known (Owen, 1972). The integrand is a polynomial, so the quadrature is exact.
        points, weights = np.polynomial.legendre.leggauss((len(FEATURE_NAMES) + 1) // 2)
        inclusion_prob = (points[:, None, None] + 1) / 2
        tables = []
        for leaf_value, path in self._leaves():
            shares = np.array([condition.share for condition in path.values()])
            condition_bits = (
                np.arange(2 ** len(path))[:, None] >> np.arange(len(path)) & 1
            )
            factors = inclusion_prob * condition_bits + (1 - inclusion_prob) * shares
            integrals = np.tensordot(
                weights / 2, factors.prod(axis=2, keepdims=True) / factors, axes=1
            )
            table = np.zeros((len(condition_bits), len(FEATURE_NAMES)))
            table[:, list(path)] = leaf_value * (condition_bits - shares) * integrals
            tables.append((path, table))
        return tables
