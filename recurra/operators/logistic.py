"""Regularised logistic regression in a few passes, for several training sets at once.

Each pass gives every fit its gradient and its matrix of second derivatives, one small matrix a task,
and a Newton step then needs no further data. Fits converge in under ten passes. All of them share
the passes: those of a cross-validation, say, or of models trained on ever more years.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Passes at most; a fit that needs them all doesn't converge.
MOST_PASSES = 60
#: A fit is done when a step changes no weight by more than this.
TOLERANCE = 1e-8


@dataclass(frozen=True)
class Fit:
    """What to fit: the ``parts`` of the rows to train on (None: all) and the L2 penalty on the weights."""
    penalty: float
    parts: frozenset[int] | None = None


def _pass(names: list[str], fits: list[Fit], weights: np.ndarray):
    """For each fit: the loss, its gradient and its second derivatives over a task's rows, and their weight."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(names) + 1
        out = np.zeros((len(fits), 2 + n + n * n))
        for batch in batches:
            x = np.column_stack([*(batch.column(c).to_numpy(zero_copy_only=False) for c in names), np.ones(len(batch))]).astype(float)
            y, w, part = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("label", "weight", "part"))
            for i, fit in enumerate(fits):
                own = w if fit.parts is None else w * np.isin(part, list(fit.parts))
                margin = x @ weights[i]
                p = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
                loss = own @ (np.logaddexp(0, margin) - y * margin)
                second = (x * (own * p * (1 - p))[:, None]).T @ x
                out[i] += np.concatenate(([own.sum(), loss], x.T @ (own * (p - y)), second.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(fits)), pa.int32()), pa.array([v.tobytes() for v in out], pa.binary())], names=["fit", "sums"])
    return run


def newton(patterns: DataFrame, names: list[str], fits: list[Fit]) -> np.ndarray:
    """The weights of each fit in the order of ``names``, with the intercept last.

    ``patterns`` has the columns ``names``, label (0 or 1), weight and part. The loss is the mean over
    the weighted rows plus half the penalty times the squared weights, the intercept's excepted.
    A step that doesn't lower it is halved. A fit without rows keeps weights of 0.
    """
    n = len(names) + 1
    free = np.append(np.ones(n - 1), 0.0)
    rows = patterns.select(*names, "label", F.col("weight").cast("double"), "part")
    weights, step, lowest = np.zeros((len(fits), n)), np.zeros((len(fits), n)), np.full(len(fits), np.inf)
    done = np.zeros(len(fits), dtype=bool)
    for _ in range(MOST_PASSES):
        left = np.flatnonzero(~done)
        total = np.zeros((len(left), 2 + n + n * n))
        # One row for each task and fit; patterns are few, and so are the tasks.
        for r in rows.mapInArrow(_pass(names, [fits[i] for i in left], weights[left]), "fit int, sums binary").collect():
            total[r.fit] += np.frombuffer(r.sums)
        for i, sums in zip(left, total):
            if not sums[0]:
                done[i] = True
                continue
            penalty = fits[i].penalty * free
            loss = sums[1] / sums[0] + weights[i] @ (penalty * weights[i]) / 2
            if loss > lowest[i] + 1e-12:
                step[i] /= 2
                weights[i] -= step[i]
            else:
                lowest[i] = loss
                second = sums[2 + n:].reshape(n, n) / sums[0] + np.diag(penalty + 1e-12)
                step[i] = -np.linalg.solve(second, sums[2:2 + n] / sums[0] + penalty * weights[i])
                weights[i] += step[i]
            done[i] = np.abs(step[i]).max() < TOLERANCE
        if done.all():
            return weights
    raise ArithmeticError(f"{(~done).sum()} of {len(fits)} fits don't converge")


def predicted(patterns: DataFrame, names: list[str], models: dict[tuple[int, int], np.ndarray]) -> DataFrame:
    """``patterns`` with ``model`` and ``occurs_monthly``, once for each model of their part.

    ``models`` has weights by (part, number of the model): a few for each part.
    """
    table = patterns.sparkSession.createDataFrame(
        [(part, number, [float(x) for x in w]) for (part, number), w in models.items()], "part int, model int, _weights array<double>")
    margin = sum((F.col(c) * F.col("_weights")[i] for i, c in enumerate(names)), F.col("_weights")[len(names)])
    return patterns.join(F.broadcast(table), "part").withColumn("occurs_monthly", (margin > 0).cast("int")).drop("_weights")
