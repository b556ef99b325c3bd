"""L2-regularized logistic regression for the baseline model and score recalibration.

The intercept is also penalized, which makes the minimum unique even with a single class or a
single distinct score. Spark ML's estimator supports neither that nor fitting one model per group,
so this module implements Newton's method: each iteration aggregates a gradient and a Hessian per
group, and it converges in fewer than ten iterations.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    posexplode,
    stddev_pop,
    zeroifnull,
)

from claimlens.errors import ClaimLensError
from claimlens.functions.values import logit, sigmoid
from claimlens.schema import LABEL
from claimlens.sources.inputs import records_to_dataframe
from claimlens.sources.scratch import cached

ArraysByGroup = dict[Hashable, np.ndarray]

_MAX_ITERATIONS = 100
# Convergence is quadratic, so the remaining error is far smaller than this step tolerance.
_STEP_TOLERANCE = 1e-6
_SCORE_CLIP = 1e-6


def fit_logistic(
    df: DataFrame, features: Sequence[Column], group_col: Column
) -> dict[Hashable, list[float]]:
    """Fit a model per group and return its intercept followed by one weight per feature.

    The objective is the total log loss plus half the sum of squared coefficients.
    """
    n_coefs = len(features) + 1
    design_df = df.select(
        group_col.alias("group"), array(lit(1.0), *features).alias("x"), LABEL
    )
    solvers: dict[Hashable, _NewtonSolver] = {}
    with cached(design_df):
        for _ in range(_MAX_ITERATIONS):
            coefs = {key: solver.trial for key, solver in solvers.items()}
            for key, sums in _sum_derivatives(design_df, coefs, n_coefs).items():
                solver = solvers.setdefault(
                    key, _NewtonSolver(np.zeros(n_coefs), np.zeros(n_coefs))
                )
                solver.advance(sums)
            if all(solver.has_converged for solver in solvers.values()):
                return {key: solver.trial.tolist() for key, solver in solvers.items()}
    raise ClaimLensError(
        f"logistic regression did not converge in {_MAX_ITERATIONS} passes"
    )


def baseline_probability(train_df: DataFrame, features: Sequence[str]) -> Column:
    """Fit a model on standardized ``features`` of typed rows and return its probability column.

    Missing values are imputed with the mean, and zero-variance features are ignored.
    """
    grouped = train_df.select(posexplode(array(*features))).groupBy("pos")
    stats_df = grouped.agg(avg("col"), stddev_pop("col"), F.min("col") < F.max("col"))
    scaled_cols = [
        zeroifnull((col(features[position]) - mean) / stddev)
        for position, mean, stddev, has_variance in sorted(stats_df.collect())
        if has_variance
    ]
    intercept, *weights = fit_logistic(train_df, scaled_cols, lit(0)).get(0, [0.0])
    return sigmoid(
        sum((x * weight for x, weight in zip(scaled_cols, weights)), lit(intercept))
    )


def recalibrate(scored_df: DataFrame) -> DataFrame:
    """Fit Platt scaling to each run's score log-odds and sum raw and calibrated probabilities."""
    log_odds = logit(col("score"), _SCORE_CLIP)
    coefs = fit_logistic(scored_df, [log_odds], col("model_run_id"))
    coefs_df = records_to_dataframe(
        scored_df.sparkSession,
        (
            {"model_run_id": run_id, "intercept": b, "slope": w}
            for run_id, (b, w) in coefs.items()
        ),
        {"model_run_id": "string", "slope": "double", "intercept": "double"},
    )
    calibrated = sigmoid(col("intercept") + col("slope") * log_odds)
    return (
        scored_df.join(coefs_df, "model_run_id")
        .groupBy("model_run_id")
        .agg(
            count("*").alias("n_rows"),
            F.sum(LABEL).alias("n_claims"),
            F.max("slope").alias("slope"),
            F.max("intercept").alias("intercept"),
            F.sum("score").alias("raw_expected"),
            F.sum(calibrated).alias("calibrated_expected"),
        )
    )


@dataclass
class _NewtonSolver:
    """Newton's method state for one group, with step halving when the loss increases."""

    accepted: np.ndarray
    trial: np.ndarray
    loss: float = np.inf

    @property
    def has_converged(self) -> bool:
        return np.abs(self.trial - self.accepted).max() < _STEP_TOLERANCE

    def advance(self, sums: np.ndarray) -> None:
        n_coefs = len(self.trial)
        loss = sums[0] + self.trial @ self.trial / 2
        if loss > self.loss * (1 + 1e-9):
            self.trial = (self.accepted + self.trial) / 2
            return
        gradient = sums[1 : n_coefs + 1] + self.trial
        hessian = sums[n_coefs + 1 :].reshape(n_coefs, n_coefs) + np.eye(n_coefs)
        self.accepted, self.loss = self.trial, loss
        self.trial = self.accepted - np.linalg.solve(hessian, gradient)


def _sum_derivatives(
    design_df: DataFrame, coefs: ArraysByGroup, n_coefs: int
) -> ArraysByGroup:
    """Return each group's summed log loss, gradient and flattened Hessian as a single array."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            groups = batch["group"].dictionary_encode()
            matrix = batch["x"].flatten().to_numpy().reshape(-1, n_coefs)
            for code, key in enumerate(groups.dictionary.to_pylist()):
                group_mask = groups.indices.to_numpy() == code
                x = matrix[group_mask]
                y = batch[LABEL].to_numpy()[group_mask]
                margin = x @ coefs.get(key, np.zeros(n_coefs))
                softplus = np.logaddexp(0, margin)
                p = np.exp(margin - softplus)
                terms = (
                    np.sum(softplus - y * margin),
                    (p - y) @ x,
                    (x.T * (p * (1 - p))) @ x,
                )
                totals[key] = totals.get(key, 0) + np.concatenate(terms, axis=None)
        if totals:
            keys = pa.array(list(totals), batch["group"].type)
            yield pa.record_batch(
                [keys, pa.array(list(totals.values()))], ["group", "sums"]
            )

    group_type = design_df.schema["group"].dataType.simpleString()
    partials_df = design_df.mapInArrow(
        sum_partition, f"group {group_type}, sums array<double>"
    )
    totals_df = (
        partials_df.select("group", posexplode("sums"))
        .groupBy("group", "pos")
        .sum("col")
    )
    sums = defaultdict(lambda: np.zeros(1 + n_coefs + n_coefs * n_coefs))
    for key, position, total in totals_df.collect():
        sums[key][position] = total
    return sums
