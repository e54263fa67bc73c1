"""Boosted tree data structures and vectorized inference on feature arrays."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np

# One array per feature, all of equal length, with NaN for missing values.
FeatureArrays = Mapping[str, np.ndarray]


class Node(NamedTuple):
    """A split, or a leaf if `feature` is None. `cover` is the training weight that reached it."""

    feature: str | None = None
    threshold: float | None = None
    left_child: int | None = None
    right_child: int | None = None
    missing_left: bool | None = None
    gain: float | None = None
    leaf_value: float | None = None
    cover: float = 1.0


# The root is at index 0, and child nodes are referenced by index.
Tree = tuple[Node, ...]


def _expected_leaf_value(
    tree: Tree, known_features: FeatureArrays, node_index: int = 0
) -> np.ndarray | float:
    """Follow splits on known features; at other splits, average the children weighted by cover."""
    node = tree[node_index]
    if node.feature is None:
        return node.leaf_value
    left = _expected_leaf_value(tree, known_features, node.left_child)
    right = _expected_leaf_value(tree, known_features, node.right_child)
    if node.feature not in known_features:
        left_cover = tree[node.left_child].cover
        right_cover = tree[node.right_child].cover
        return (left_cover * left + right_cover * right) / (left_cover + right_cover)
    values = known_features[node.feature]
    if node.missing_left:
        return np.where(values >= node.threshold, right, left)
    return np.where(values < node.threshold, left, right)


@dataclass(frozen=True)
class Ensemble:
    """Trees in boosting order. The margin, or log-odds, is the sum of the leaf values reached."""

    features: tuple[str, ...]
    trees: tuple[Tree, ...]

    def first(self, num_trees: int) -> "Ensemble":
        """Return the ensemble truncated to its first `num_trees` trees."""
        return Ensemble(self.features, self.trees[:num_trees])

    def thresholds(self) -> dict[str, list[float]]:
        """Return each feature's distinct split thresholds in ascending order."""
        nodes = [node for tree in self.trees for node in tree]
        return {
            f: sorted({n.threshold for n in nodes if n.feature == f})
            for f in self.features
        }

    def margins(self, points: FeatureArrays) -> dict[str, np.ndarray]:
        """Compute the `margin` of each point."""
        return {"margin": self._margin(points, self.features)}

    def staged_margins(self, points: FeatureArrays) -> dict[str, np.ndarray]:
        """Compute each point's cumulative `margins` after every boosting round."""
        zeros = np.zeros(len(points[self.features[0]]))
        leaf_values = np.column_stack(
            [zeros + _expected_leaf_value(tree, points) for tree in self.trees]
        )
        return {"margins": leaf_values.cumsum(axis=1)}

    def explanations(self, points: FeatureArrays) -> dict[str, np.ndarray]:
        """Compute each point's `margin` and split it into `base_value` and `shapley_<feature>`.

        These are the path-dependent Shapley values of Lundberg, Erion and Lee (2018).
        """
        num_features = len(self.features)
        subset_margins = {
            frozenset(subset): self._margin(points, subset)
            for size in range(num_features + 1)
            for subset in combinations(self.features, size)
        }
        result = {
            "margin": subset_margins[frozenset(self.features)],
            "base_value": subset_margins[frozenset()],
        }
        for feature in self.features:
            result[f"shapley_{feature}"] = sum(
                (subset_margins[subset | {feature}] - subset_margins[subset])
                / (num_features * comb(num_features - 1, len(subset)))
                for subset in subset_margins
                if feature not in subset
            )
        return result

    def _margin(
        self, points: FeatureArrays, known_features: tuple[str, ...]
    ) -> np.ndarray:
        values = {feature: points[feature] for feature in known_features}
        zeros = np.zeros(len(points[self.features[0]]))
        return sum((_expected_leaf_value(tree, values) for tree in self.trees), zeros)
