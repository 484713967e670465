"""Linear models from sums of products, which one pass over the rows collects for all groups.

Sums of groups can be added, so models of "all years before" need no pass of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_sums(rows: DataFrame, features: list[str], label: str, group: str) -> dict[int, np.ndarray]:
    """For each value of ``group`` (whole numbers, few), the sums of all products of two columns.

    The columns are: 1 where a feature is known, by feature; the features, 0 where unknown; the
    label; and 1. Labels and groups must be known.
    """
    width = 2 * len(features) + 2

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            values = np.stack([np.asarray(batch.column(f"x{i}").fill_null(np.nan), np.float64) for i in range(len(features))], 1)
            known, groups = ~np.isnan(values), np.asarray(batch.column("group"))
            table = np.concatenate([known, np.where(known, values, 0), np.asarray(batch.column("label"))[:, None], np.ones((len(values), 1))], 1)
            for own in np.unique(groups).tolist():
                part = table[groups == own]
                sums[own] = sums.get(own, 0) + part.T @ part
        yield pa.record_batch([pa.array(list(sums), pa.int64()), pa.array([s.ravel().tolist() for s in sums.values()], pa.list_(pa.float64()))], names=["key", "sums"])

    def add(parts: pa.Table) -> pa.Table:
        total = np.asarray(parts.column("sums").combine_chunks().flatten()).reshape(-1, width * width).sum(0)
        return pa.table({"key": parts.column("key").slice(0, 1), "sums": pa.array([total.tolist()], pa.list_(pa.float64()))})

    schema = "key long, sums array<double>"
    columns = [F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)]
    known = rows.select(F.col(group).cast("long").alias("group"), F.col(label).cast("double").alias("label"), *columns).dropna(subset=["group", "label"])
    # One row for each group.
    return {key: np.array(sums).reshape(width, width) for key, sums in known.mapInArrow(collect, schema).groupBy("key").applyInArrow(add, schema).collect()}


@dataclass(frozen=True)
class Standardised:
    """Rows with unknown features at their mean, in terms of features of mean 0 and deviation 1."""

    count: int
    label_mean: float
    means: np.ndarray
    deviations: np.ndarray
    products: np.ndarray
    with_label: np.ndarray

    @classmethod
    def of(cls, sums: np.ndarray, lost_degrees: int = 0) -> Standardised:
        """From ``product_sums``. A feature that never varies has deviation 0 and no products."""
        size = (len(sums) - 2) // 2
        seen, value, label, one = slice(0, size), slice(size, 2 * size), -2, -1
        count, label_mean = sums[one, one], sums[one, label] / sums[one, one]
        means = sums[value, one] / np.maximum(sums[seen, one], 1)
        shifted = means[:, None] * sums[seen, value]
        products = sums[value, value] - shifted - shifted.T + np.outer(means, means) * sums[seen, seen]
        with_label = sums[value, label] - means * sums[seen, label]
        varies = np.diag(products) > 1e-12 * np.diag(sums[value, value])
        deviations = np.where(varies, np.sqrt(np.maximum(np.diag(products), 0) / max(count - lost_degrees, 1)), 0)
        scale = np.where(varies, 1 / np.where(varies, deviations, 1), 0)
        return cls(int(count), float(label_mean), means, deviations, products * np.outer(scale, scale), with_label * scale)

    def ridge(self, alpha: float = 0.0) -> np.ndarray:
        """Weights of the least squared error plus ``alpha`` times their squares; 0 for features that never vary."""
        return np.linalg.lstsq(self.products + alpha * np.eye(len(self.means)), self.with_label, rcond=None)[0]

    def sparse(self, absolute: float, square: float = 0.0, rounds: int = 10_000, close: float = 1e-12) -> np.ndarray:
        """Weights of half the mean squared error plus ``absolute`` times their sizes and ``square`` times their squares.

        Each weight in turn takes its best value beside the others, until none moves.
        """
        products, target = self.products / self.count, self.with_label / self.count
        weights = np.zeros(len(target))
        for _ in range(rounds):
            before = weights.copy()
            for i in np.flatnonzero(self.deviations):
                pull = target[i] - products[i] @ weights + products[i, i] * weights[i]
                weights[i] = np.sign(pull) * max(abs(pull) - absolute, 0) / (products[i, i] + 2 * square)
            if np.abs(weights - before).max(initial=0) <= close * np.abs(weights).max(initial=0):
                break
        return weights
