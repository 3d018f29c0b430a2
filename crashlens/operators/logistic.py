"""Logistic regression with a squared penalty, fitted exactly on grouped rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

GROUP_COLUMNS = ("features", "amounts", "rows", "hits")


def fit_logistic(groups: DataFrame, features: int, intercept: bool = True, most_steps: int = 50) -> np.ndarray:
    """Coefficients that minimise the logistic loss over all rows plus half their squared sum.

    ``groups`` holds equal rows once: ``features array<int>`` and ``amounts array<double>`` say which
    features a row has and how much of each, ``rows`` how many rows there are and ``hits`` how many of them
    were hits. All arrays have the same length. The result has a number for each of the ``features``, then
    the intercept, which carries no penalty; it is 0 if not wanted. With an intercept there must
    be rows that are hits and rows that are not, as no finite minimum exists otherwise.

    Newton's method: each step reads ``groups`` once, and the tasks return sums over their rows, of the
    size ``features`` squared. That suits features made from lists of codes, up to a few thousand.
    """
    size = features + 1

    def sums_at(point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + size + size * size)
            loss, gradient, curvature = total[:1], total[1 : size + 1], total[size + 1 :]
            for batch in batches:
                if not batch.num_rows:
                    continue
                having, amounts = (
                    batch.column(name).flatten().to_numpy().reshape(batch.num_rows, -1) for name in ("features", "amounts")
                )
                rows, hits = batch.column("rows").to_numpy(), batch.column("hits").to_numpy()
                if intercept:
                    having = np.column_stack([having, np.full(len(rows), size - 1)])
                    amounts = np.column_stack([amounts, np.ones(len(rows))])
                score = (point[having] * amounts).sum(axis=1)
                chance = 1 / (1 + np.exp(-score))
                loss += (rows * np.logaddexp(0, score) - hits * score).sum()
                off, spread = rows * chance - hits, rows * chance * (1 - chance)
                for i in range(having.shape[1]):
                    gradient += np.bincount(having[:, i], off * amounts[:, i], minlength=size)
                    for j in range(having.shape[1]):
                        at = having[:, i].astype(np.int64) * size + having[:, j]
                        curvature += np.bincount(at, spread * amounts[:, i] * amounts[:, j], minlength=size * size)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

        parts = groups.select(*GROUP_COLUMNS).mapInArrow(add, "sums binary").collect()
        total = sum((np.frombuffer(part["sums"]) for part in parts), np.zeros(1 + size + size * size))
        penalty = np.append(np.ones(features), 0.0)
        curvature = total[size + 1 :].reshape(size, size) + np.diag(penalty)
        if not intercept:
            curvature[-1, -1] = 1
        return total[0] + (penalty * point**2).sum() / 2, total[1 : size + 1] + penalty * point, curvature

    point, step = np.zeros(size), np.zeros(size)
    loss, gradient, curvature = sums_at(point)
    for _ in range(most_steps):
        step = -np.linalg.solve(curvature, gradient)
        if np.abs(step).max() < 1e-9:
            return point + step
        # Far from the minimum a whole step can lead uphill; a part of it never does.
        while (found := sums_at(point + step))[0] > loss + 1e-9 * abs(loss):
            step = step / 2
        point = point + step
        loss, gradient, curvature = found
    raise RuntimeError(f"no minimum found in {most_steps} steps")
