"""Interpretable baseline for the trees: logistic regression on supplier risk and log amount."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import log_loss, sigmoid, total
from quayside.ml.dataset import LABEL, get_holdout_rows, train_rows
from quayside.sources.scratch import materialize
from quayside.sources.tables import empty_df, single_row_df

BASELINE_SCHEMA = """
    train_rows bigint, intercept double, risk_weight double, log_amount_weight double,
    train_log_loss double, test_log_loss double"""

_TERMS = ("one", "supplier_risk_score", "log_amount")
_MAX_PASSES = 100


@dataclass(frozen=True)
class _Objective:
    """The regularized loss, gradient and Hessian at a given weight vector."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def fit_logistic_baseline(examples_df: DataFrame, l2_penalty: float = 1.0) -> DataFrame:
    """Fit the baseline on a train/test split with features; return one row of weights and losses.

    The result is empty unless the training set contains both classes. The weights minimize the
    summed training loss plus `l2_penalty` / 2 times the squared weights, excluding the intercept.
    """
    spark = examples_df.sparkSession
    valid_df = examples_df.where(
        F.col("supplier_risk_score").isNotNull() & (F.col("amount_usd") > 0)
    )
    columns = (
        "is_train",
        LABEL,
        "supplier_risk_score",
        F.log("amount_usd").alias("log_amount"),
    )
    features_df = materialize(valid_df.select(*columns), "logistic").withColumn(
        "one", F.lit(1.0)
    )
    train_df = train_rows(features_df)
    row_count, delayed_count = train_df.agg(F.count("*"), total(LABEL)).first()
    if delayed_count in (0, row_count):
        return empty_df(spark, BASELINE_SCHEMA)

    initial_weights = np.array(
        [np.log(delayed_count / (row_count - delayed_count)), 0.0, 0.0]
    )
    weights = _minimise(
        train_df, initial_weights, np.array([0.0, l2_penalty, l2_penalty])
    )
    mean_loss = F.avg(log_loss(_margin(weights), F.col(LABEL)))
    return single_row_df(
        spark,
        BASELINE_SCHEMA,
        train_rows=row_count,
        **dict(
            zip(("intercept", "risk_weight", "log_amount_weight"), weights.tolist())
        ),
        train_log_loss=train_df.agg(mean_loss).scalar(),
        test_log_loss=get_holdout_rows(features_df).agg(mean_loss).scalar(),
    )


def _margin(weights: np.ndarray) -> Column:
    return sum(F.col(term) * weight for term, weight in zip(_TERMS, weights.tolist()))


def _minimise(
    train_df: DataFrame, weights: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimize the loss with Newton's method, using one aggregation per step.

    This takes about six passes over the data, whereas L-BFGS takes dozens.
    """
    current = _evaluate_objective(train_df, weights, penalties)
    step = np.linalg.solve(current.hessian, current.gradient)
    for _ in range(_MAX_PASSES):
        # Convergence is quadratic, so the error left after a step this small is about 1e-12.
        if np.abs(step).max() < 1e-6:
            return weights - step
        candidate = _evaluate_objective(train_df, weights - step, penalties)
        if candidate.value > current.value * (1 + 1e-9):
            step = step / 2
            continue
        weights, current = weights - step, candidate
        step = np.linalg.solve(current.hessian, current.gradient)
    raise ArithmeticError(
        f"logistic regression did not converge in {_MAX_PASSES} passes"
    )


def _evaluate_objective(
    train_df: DataFrame, weights: np.ndarray, penalties: np.ndarray
) -> _Objective:
    margin = F.col("margin")
    probability = F.col("chance")
    label = F.col(LABEL)
    terms = [F.col(term) for term in _TERMS]
    variance = probability * (1 - probability)
    loss, gradient, hessian = (
        train_df.withColumn("margin", _margin(weights))
        .withColumn("chance", sigmoid(margin))
        .agg(
            F.sum(log_loss(margin, label)),
            F.array(*(F.sum((probability - label) * term) for term in terms)),
            F.array(
                *(F.array(*(F.sum(variance * a * b) for b in terms)) for a in terms)
            ),
        )
        .first()
    )
    return _Objective(
        loss + penalties @ weights**2 / 2,
        np.array(gradient) + penalties * weights,
        np.array(hessian) + np.diag(penalties),
    )
