"""Gradient boosting with logistic loss in two passes over the data, regardless of tree count.

Spark finds the bin edges of each feature, then counts rows and positive labels per cell of the
resulting grid. Rows in a cell always share one margin, so these counts are sufficient statistics:
the result equals histogram-based, second-order boosting (Chen and Guestrin, 2016) on the rows. A
row-based trainer such as MLlib's instead scans the data for every level of every tree.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import is_finite
from quayside.ml.grid import CELL_COLUMN, BinGrid
from quayside.ml.trees import Ensemble, Node, Tree

# Size limit of the histogram collected to the driver: two features of 256 bins, or three of 64.
MAX_CELLS = 300_000
# Bin edges lie on a log scale with 1% steps, covering all finite doubles in under 300,000 points.
_STEPS_PER_LOG_UNIT = 100


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. `min_child_weight` sums the hessian p(1 - p), about 0.2 per row."""

    n_estimators: int = 150
    max_depth: int = 4
    learning_rate: float = 0.1
    l2_penalty: float = 1.0
    min_child_weight: float = 1.0
    max_bins: int = 256

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if not value > 0:
                raise ValueError(f"{name} must be positive, not {value}")


@dataclass(frozen=True)
class LabelHistogram:
    """Per-feature bin indices, row counts and positive counts for the non-empty cells of a grid."""

    grid: BinGrid
    bins: np.ndarray
    rows: np.ndarray
    positives: np.ndarray


def build_quantile_grid(
    examples: DataFrame, features: Sequence[str], max_bins: int
) -> BinGrid:
    """Discretize each feature into at most `max_bins` bins of roughly equal frequency.

    Unlike a quantile sketch, counting on a fixed scale is deterministic: the edges, and therefore
    the model, do not depend on row order or partitioning.
    """
    value = F.col("value")
    step = F.floor(F.log(F.abs(value)) * _STEPS_PER_LOG_UNIT)
    quantized = F.when(value == 0, 0.0).otherwise(
        F.signum(value) * F.exp(step / _STEPS_PER_LOG_UNIT)
    )
    features_df = examples.select(
        *(F.col(feature).cast("double") for feature in features)
    )
    value_counts = (
        features_df.unpivot([], list(features), "feature", "value")
        .where(is_finite(value))
        .groupBy("feature", quantized.alias("mark"))
        .agg(F.count("*").alias("rows"))
        .toArrow()
        .to_pandas()
    )
    edges = {}
    for feature in features:
        counts = value_counts[value_counts.feature == feature].sort_values("mark")
        edge_idx = np.arange(1, len(counts))
        if len(counts) > max_bins:
            cdf = counts.rows.cumsum() / counts.rows.sum()
            after_quantile = np.searchsorted(cdf, np.arange(1, max_bins) / max_bins) + 1
            edge_idx = np.intersect1d(edge_idx, after_quantile)
        edges[feature] = counts.mark.to_numpy()[edge_idx]
    return BinGrid(edges)


def build_label_histogram(
    examples: DataFrame, features: Sequence[str], label: str, max_bins: int
) -> LabelHistogram:
    """Aggregate rows with a 0/1 `label` into a histogram of at most `MAX_CELLS` cells."""
    if (max_bins + 1) ** len(features) > MAX_CELLS:
        raise ValueError(
            f"{max_bins} bins of {len(features)} features exceed {MAX_CELLS} cells"
        )
    grid = build_quantile_grid(examples, features, max_bins)
    counts = (
        grid.with_cell(examples)
        .groupBy(CELL_COLUMN)
        .agg(F.count("*").alias("rows"), F.sum(label).alias("positives"))
        .toArrow()
        .sort_by(CELL_COLUMN)
    )
    bins = np.array(np.unravel_index(counts[CELL_COLUMN].to_numpy(), grid.shape))
    return LabelHistogram(
        grid, bins, counts["rows"].to_numpy(), counts["positives"].to_numpy()
    )


def fit_from_histogram(histogram: LabelHistogram, params: BoostingParams) -> Ensemble:
    """Fit the ensemble. The first tree includes the prior log-odds, so margins need no offset."""
    counts = histogram.rows
    positives = histogram.positives
    prior = float(np.log((positives.sum() + 0.5) / ((counts - positives).sum() + 0.5)))
    margins = np.full(len(counts), prior)
    trees = []
    for _ in range(params.n_estimators):
        probs = 1 / (1 + np.exp(-margins))
        derivatives = np.array(
            [counts * probs - positives, counts * probs * (1 - probs)]
        )
        tree, updates = _grow_tree(
            histogram, derivatives, params, 0.0 if trees else prior
        )
        trees.append(tree)
        margins += updates
    return Ensemble(tuple(histogram.grid.edges), tuple(trees))


def fit_trees(
    examples: DataFrame, features: Sequence[str], label: str, params: BoostingParams
) -> Ensemble:
    """Fit boosted trees on all `examples`. Each split learns a direction for missing values."""
    return fit_from_histogram(
        build_label_histogram(examples, features, label, params.max_bins), params
    )


def _grow_tree(
    histogram: LabelHistogram,
    derivatives: np.ndarray,
    params: BoostingParams,
    offset: float,
) -> tuple[Tree, np.ndarray]:
    """Fit one tree to the gradients and hessians, and return it with each cell's margin update."""
    nodes: list[Node] = []
    updates = np.zeros(len(histogram.rows))

    def grow_subtree(cells: np.ndarray, depth: int) -> int:
        node_idx = len(nodes)
        nodes.append(Node())
        split = None
        if depth < params.max_depth:
            split = _find_best_split(
                histogram.grid, histogram.bins[:, cells], derivatives[:, cells], params
            )
        if split is None:
            gradient, hessian = derivatives[:, cells].sum(axis=1).tolist()
            updates[cells] = update = (
                -params.learning_rate * gradient / (hessian + params.l2_penalty)
            )
            nodes[node_idx] = Node(
                leaf_value=offset + update, cover=max(hessian, 1e-12)
            )
        else:
            node, left_mask = split
            left = grow_subtree(cells[left_mask], depth + 1)
            right = grow_subtree(cells[~left_mask], depth + 1)
            cover = nodes[left].cover + nodes[right].cover
            nodes[node_idx] = node._replace(
                left_child=left, right_child=right, cover=cover
            )
        return node_idx

    grow_subtree(np.arange(len(updates)), 0)
    return tuple(nodes), updates


def _find_best_split(
    grid: BinGrid, bins: np.ndarray, derivatives: np.ndarray, params: BoostingParams
) -> tuple[Node, np.ndarray] | None:
    """Return the highest-gain split and its left-child mask, or None if no split reduces loss."""

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.l2_penalty)

    parent = derivatives.sum(axis=1)
    if parent[1] < 2 * params.min_child_weight:
        return None
    best, best_gain = None, 1e-6
    for (feature, edges), cell_bins, n_bins in zip(
        grid.edges.items(), bins, grid.shape
    ):
        bin_sums = np.array(
            [np.bincount(cell_bins, weights, n_bins) for weights in derivatives]
        )
        cumulative = bin_sums[:, :-2].cumsum(axis=1)
        missing = bin_sums[:, -1:]
        # Axes: derivative, whether missing values go left, edge.
        left = np.stack([cumulative, cumulative + missing], axis=1)
        right = parent[:, None, None] - left
        is_valid = np.minimum(left[1], right[1]) >= params.min_child_weight
        gains = np.where(
            is_valid, score_node(left) + score_node(right) - score_node(parent), 0.0
        )
        side, edge = np.unravel_index(gains.argmax(), gains.shape)
        if gains[side, edge] > best_gain:
            best_gain = float(gains[side, edge])
            # If this node saw no missing values in training, default to the higher-weight child.
            missing_left = bool(
                side if missing.any() else left[1, 0, edge] >= right[1, 0, edge]
            )
            left_mask = np.where(
                cell_bins == n_bins - 1, missing_left, cell_bins <= edge
            )
            best = (
                Node(feature, edges[edge], missing_left=missing_left, gain=best_gain),
                left_mask,
            )
    return best
