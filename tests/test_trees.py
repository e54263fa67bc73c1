"""Tests for tree scoring, explanations and training against row-by-row reference implementations."""

import math
from itertools import permutations, product

import numpy as np
import pytest

from quayside.ml.boosting import (
    BoostingParams,
    fit_trees,
    build_label_histogram,
    build_quantile_grid,
)
from quayside.ml.grid import apply_trees
from quayside.ml.trees import Ensemble, Node
from tests.builders import make_df
from tests.comparison import collect_records

FEATURES = ("a", "b", "c")
ENSEMBLE = Ensemble(
    FEATURES,
    (
        (
            Node("a", 0.0, 1, 2, missing_left=True, cover=10),
            Node(leaf_value=-1.0, cover=3),
            Node("b", 5.0, 3, 4, missing_left=False, cover=7),
            Node(leaf_value=0.5, cover=2),
            Node("c", -2.0, 5, 6, missing_left=True, cover=5),
            Node(leaf_value=2.0, cover=1),
            Node("a", 1.5, 7, 8, missing_left=False, cover=4),
            Node(leaf_value=-0.25, cover=3),
            Node(leaf_value=4.0, cover=1),
        ),
        (Node(leaf_value=0.125),),
        (
            Node("b", 1.5, 1, 2, missing_left=True, cover=4),
            Node(leaf_value=0.75, cover=1),
            Node(leaf_value=-0.5, cover=3),
        ),
    ),
)
VALUES = [
    -math.inf,
    -2.0,
    -0.0,
    1.5,
    math.nextafter(5, 0),
    5.0,
    math.inf,
    math.nan,
    None,
]


def traverse_tree(tree, feature_values, node_index=0):
    node = tree[node_index]
    if node.feature is None:
        return node.leaf_value
    if node.feature not in feature_values:
        children = (node.left_child, node.right_child)
        return (
            sum(
                tree[child].cover * traverse_tree(tree, feature_values, child)
                for child in children
            )
            / node.cover
        )
    value = feature_values[node.feature]
    go_left = (
        node.missing_left
        if value is None or math.isnan(value)
        else value < node.threshold
    )
    return traverse_tree(
        tree, feature_values, node.left_child if go_left else node.right_child
    )


def margin(ensemble, row, features):
    return sum(
        traverse_tree(tree, {name: row[name] for name in features})
        for tree in ensemble.trees
    )


@pytest.mark.parametrize("max_bytes", [2**20, 0], ids=["tabulated", "walked"])
def test_margins_and_shapley_values_match_brute_force(spark, max_bytes):
    df = make_df(spark, "a double, b double, c double", list(product(VALUES, repeat=3)))
    explained = apply_trees(df, ENSEMBLE, Ensemble.explanations, max_bytes=max_bytes)
    records = collect_records(
        apply_trees(explained, ENSEMBLE, Ensemble.staged_margins, max_bytes=max_bytes)
    )
    assert len(records) == len(VALUES) ** 3
    feature_orders = list(permutations(FEATURES))
    for row in records:
        assert row["margins"] == [
            margin(ENSEMBLE.first(n), row, FEATURES) for n in (1, 2, 3)
        ]
        assert row["margin"] == row["margins"][-1]
        assert row["base_value"] == pytest.approx(margin(ENSEMBLE, row, ()))
        for feature in FEATURES:
            contributions = [
                margin(ENSEMBLE, row, order[: order.index(feature) + 1])
                - margin(ENSEMBLE, row, order[: order.index(feature)])
                for order in feature_orders
            ]
            assert row[f"shapley_{feature}"] == pytest.approx(
                sum(contributions) / len(feature_orders)
            )


@pytest.fixture(scope="module")
def examples():
    rng = np.random.default_rng(1)
    a = rng.normal(size=600)
    b = rng.lognormal(5, 2, size=600)
    missing_mask = rng.random(600) < 0.15
    odds = np.exp(np.where(missing_mask, 2.0, a) + (b > 300) - 1)
    labels = rng.random(600) < odds / (1 + odds)
    return [
        {"a": None if is_missing else float(x), "b": float(y), "label": int(label)}
        for x, y, is_missing, label in zip(a, b, missing_mask, labels)
    ]


def reference_boosting_margins(examples, bin_edges, params):
    """Return training margins from second-order boosting with exhaustive row-level split search."""
    labels = np.array([row["label"] for row in examples])
    columns = {
        name: np.array([row[name] for row in examples], dtype=float)
        for name in bin_edges
    }
    split_masks = [
        np.where(np.isnan(values), missing_left, values < edge)
        for name, values in columns.items()
        for missing_left in (False, True)
        for edge in bin_edges[name]
    ]
    margins = np.full(
        len(labels), math.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    )

    def grow_tree(node_mask, remaining_depth, gradient, hessian):
        def score_node(mask):
            return gradient[mask].sum() ** 2 / (hessian[mask].sum() + params.l2_penalty)

        splits = [
            (node_mask & left_mask, node_mask & ~left_mask)
            for left_mask in split_masks
            if remaining_depth
        ]
        valid_splits = [
            s
            for s in splits
            if min(hessian[mask].sum() for mask in s) >= params.min_child_weight
        ]
        best_split = max(
            valid_splits, key=lambda split: sum(map(score_node, split)), default=None
        )
        if (
            best_split is None
            or sum(map(score_node, best_split)) - score_node(node_mask) <= 1e-6
        ):
            step = gradient[node_mask].sum() / (
                hessian[node_mask].sum() + params.l2_penalty
            )
            margins[node_mask] -= params.learning_rate * step
        else:
            for child_mask in best_split:
                grow_tree(child_mask, remaining_depth - 1, gradient, hessian)

    for _ in range(params.n_estimators):
        probability = 1 / (1 + np.exp(-margins))
        grow_tree(
            np.full(len(labels), True),
            params.max_depth,
            probability - labels,
            probability * (1 - probability),
        )
    return margins


def test_histogram_boosting_matches_row_level_reference(spark, examples):
    params = BoostingParams(
        n_estimators=12, max_depth=3, min_child_weight=3, max_bins=12
    )
    df = make_df(spark, "a double, b double, label int", examples)
    ensemble = fit_trees(df, ("a", "b"), "label", params)
    expected = reference_boosting_margins(
        examples, build_quantile_grid(df, ("a", "b"), 12).edges, params
    )
    assert [margin(ensemble, row, "ab") for row in examples] == pytest.approx(expected)
    assert fit_trees(df.repartition(7, "b"), ("a", "b"), "label", params) == ensemble
    for tree in ensemble.trees:
        split_nodes = [node for node in tree if node.feature]
        assert all(
            n.cover == tree[n.left_child].cover + tree[n.right_child].cover
            for n in split_nodes
        )


def test_quantile_bins_have_similar_row_counts(spark, examples):
    df = make_df(spark, "a double, b double, label int", examples)
    bin_edges = build_quantile_grid(df, ("b",), 10).edges["b"]
    bin_counts = np.bincount(
        np.searchsorted(bin_edges, [row["b"] for row in examples], side="right")
    )
    assert len(bin_counts) == 10 and all(50 <= count <= 70 for count in bin_counts)


@pytest.mark.parametrize(
    "odd_rows",
    [
        [],
        [(None, None, 1)],
        [(math.inf, 0.0, 0), (-1.7e308, 5e-324, 0), (math.nan, 1.7e308, 0)],
    ],
    ids=["empty", "all-missing", "extreme"],
)
def test_fit_trees_handles_degenerate_training_sets(spark, odd_rows):
    df = make_df(spark, "a double, b double, label int", odd_rows)
    ensemble = fit_trees(df, ("a", "b"), "label", BoostingParams(n_estimators=3))
    assert len(ensemble.trees) == 3
    assert math.isfinite(margin(ensemble, {"a": 1.0, "b": None}, "ab"))


def test_rejects_histogram_with_too_many_cells(spark):
    with pytest.raises(ValueError, match="cells"):
        build_label_histogram(spark.range(1), ("a", "b", "c", "d"), "label", 64)
