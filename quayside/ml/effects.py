"""Ridge regression of the delay label with one effect per supplier and one per tenant.

Orders are aggregated to counts per supplier and tenant. The normal equations are solved by conjugate
gradient with every vector kept in a DataFrame, so suppliers and tenants are never collected.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quayside.functions.numbers import safe_divide
from quayside.ml.dataset import LABEL
from quayside.operators.joins import lookup, stack
from quayside.sources.scratch import IterationCheckpoint, cached, materialize

_MEMBER_KEYS = ("side", "member")
# A supplier or tenant with more edges than this is salted across several tasks to limit skew.
_LINKS_PER_LANE = 100_000
_TOLERANCE = 1e-10


def fit_supplier_tenant_effects(orders: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Return raw and partner-adjusted delay rates for each non-null supplier and each tenant.

    The effects minimise the squared error around the overall rate plus an L2 term scaled by
    `penalty`, which shrinks members with few orders towards that rate.
    """
    if not penalty > 0:
        raise ValueError(f"penalty must be positive, not {penalty}")
    counts = materialize(
        orders.where(F.col("supplier").isNotNull())
        .groupBy("supplier", F.col("tenant_id").alias("tenant"))
        .agg(F.count("*").alias("orders"), F.sum(LABEL).alias("delayed")),
        "trade",
    )
    overall_rate = counts.agg(safe_divide(F.sum("delayed"), F.sum("orders"))).first()[0]
    edges = stack(
        [
            _build_edges(counts, "supplier", "tenant"),
            _build_edges(counts, "tenant", "supplier"),
        ]
    )
    members = edges.groupBy(*_MEMBER_KEYS).agg(
        F.sum("orders").alias("order_count"),
        (F.sum("delayed") / F.sum("orders")).alias("raw_rate"),
        F.ceil(F.count("*") / _LINKS_PER_LANE).alias("lanes"),
        (F.sum("orders") + penalty).alias("weight"),
        (F.sum("delayed") - overall_rate * F.sum("orders")).alias("residual"),
    )
    salt = F.pmod(F.xxhash64("other_member"), F.col("lanes")) + 1
    salted = lookup(
        edges, members.select(*_MEMBER_KEYS, "lanes"), _MEMBER_KEYS
    ).withColumn("lane", salt)
    with cached(
        salted.drop("lanes", "delayed").repartition(*_MEMBER_KEYS, "lane")
    ) as partitioned:
        solution = _solve_conjugate_gradient(members, partitioned)
    adjusted_rate = (overall_rate + F.col("effect")).alias("adjusted_rate")
    return solution.select(*_MEMBER_KEYS, "order_count", "raw_rate", adjusted_rate)


def _build_edges(counts: DataFrame, side: str, other_side: str) -> DataFrame:
    return counts.select(
        F.lit(side).alias("side"),
        F.col(side).alias("member"),
        F.lit(other_side).alias("other_side"),
        F.col(other_side).alias("other_member"),
        "orders",
        "delayed",
    )


def _solve_conjugate_gradient(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Solve for each member's `effect`, given the diagonal `weight` and right-hand side `residual`.

    The edges are not reshuffled. Each iteration runs one action, which checkpoints the members and
    computes the aggregates for the next iteration in the same pass.
    """
    weight, residual, direction, matvec = map(
        F.col, ("weight", "residual", "direction", "image")
    )
    metric_exprs = (
        F.max(F.abs(residual / weight)).alias("error"),
        F.sum(residual**2 / weight).alias("size"),
        F.sum(direction * matvec).alias("curvature"),
        F.sum(residual * matvec / weight).alias("overlap"),
        F.sum(matvec**2 / weight).alias("image_size"),
    )
    state = members.withColumns({"effect": F.lit(0.0), "direction": residual / weight})
    salt = F.explode(F.sequence(F.lit(1), "lanes")).alias("lane")
    checkpoint = IterationCheckpoint("effects")
    while True:
        neighbour_sums = (
            edges.join(
                state.select(*_MEMBER_KEYS, salt, direction), [*_MEMBER_KEYS, "lane"]
            )
            .groupBy(
                F.col("other_side").alias("side"), F.col("other_member").alias("member")
            )
            .agg(F.sum(F.col("orders") * direction).alias("pull"))
        )
        joined = state.join(neighbour_sums, list(_MEMBER_KEYS))
        joined = joined.withColumn("image", weight * direction + F.col("pull")).drop(
            "pull"
        )
        observation = Observation()
        state = checkpoint.advance(joined.observe(observation, *metric_exprs))
        metrics = observation.get
        if (metrics.get("error") or 0) <= _TOLERANCE:
            return state
        alpha = metrics["size"] / metrics["curvature"]
        beta = (
            1
            + alpha
            * (alpha * metrics["image_size"] - 2 * metrics["overlap"])
            / metrics["size"]
        )
        state = state.withColumns(
            {
                "effect": F.col("effect") + alpha * direction,
                "residual": residual - alpha * matvec,
            }
        ).withColumn("direction", residual / weight + beta * direction)
