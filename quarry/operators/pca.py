"""Principal components of standardised vectors.

Standardisation collects one mean and one deviation per dimension.  The
covariance matrix is built by MLlib's distributed aggregation; only the
``d x d`` matrix reaches the driver, where it is decomposed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Standardizer:
    """Per-dimension mean and population deviation; a constant dimension is only centred."""

    means: list[float]
    stds: list[float]

    @classmethod
    def fit(cls, df: DataFrame, vec: str, dims: int) -> "Standardizer":
        row = df.agg(*[e for i in range(dims) for e in (
            F.avg(F.col(vec)[i]).alias(f"m{i}"), F.stddev_pop(F.col(vec)[i]).alias(f"s{i}"))]).first()
        return cls([row[f"m{i}"] for i in range(dims)], [row[f"s{i}"] for i in range(dims)])

    def apply(self, df: DataFrame, vec: str, out: str) -> DataFrame:
        means = F.array(*[F.lit(float(m)) for m in self.means])
        scales = F.array(*[F.lit(float(s) if s and s > 0 else 1.0) for s in self.stds])
        return df.withColumn(out, F.transform(
            F.col(vec), lambda x, i: (x.cast("double") - F.element_at(means, i + 1)) /
            F.element_at(scales, i + 1)))


@dataclass
class Components:
    """Unit eigenvectors (columns), sign-fixed, and eigenvalues in descending order."""

    vectors: np.ndarray
    eigenvalues: np.ndarray

    @property
    def ratios(self) -> np.ndarray:
        total = self.eigenvalues.sum()
        return self.eigenvalues / total if total > 0 else np.zeros_like(self.eigenvalues)

    def count_for(self, share: float) -> int:
        cum = np.cumsum(self.ratios)
        return int(np.searchsorted(cum, share - 1e-12) + 1)


def fit_components(df: DataFrame, vec: str, dims: int) -> Components:
    """Eigen-decomposition of the sample covariance (divisor n - 1) of ``vec``."""
    data = df.select(array_to_vector(F.col(vec)).alias("_v"))
    model = PCA(k=dims, inputCol="_v", outputCol="_p").fit(data)
    pc = np.array(model.pc.toArray(), copy=True)
    ratios = model.explainedVariance.toArray()
    var_row = df.agg(*[F.var_samp(F.col(vec)[i]).alias(f"v{i}") for i in range(dims)]).first()
    total = sum(float(var_row[f"v{i}"] or 0.0) for i in range(dims))
    eig = ratios * total
    for j in range(pc.shape[1]):
        if pc[np.argmax(np.abs(pc[:, j])), j] < 0:
            pc[:, j] = -pc[:, j]
    return Components(pc, eig)


def project(df: DataFrame, vec: str, comps: Components, k: int, out: str = "scores") -> DataFrame:
    """Scores of each row on the first ``k`` components, as an array."""
    mat = comps.vectors[:, :k]
    cols = []
    for j in range(k):
        w = F.array(*[F.lit(float(x)) for x in mat[:, j]])
        cols.append(F.aggregate(F.zip_with(F.col(vec), w, lambda a, b: a * b), F.lit(0.0),
                                lambda acc, x: acc + x))
    return df.withColumn(out, F.array(*cols))


def project_all(df: DataFrame, vec: str, comps: Components, out: str = "scores") -> DataFrame:
    """Scores on every component."""
    return project(df, vec, comps, comps.vectors.shape[1], out)


def to_vector(col: str) -> F.Column:
    return array_to_vector(F.col(col))


def to_array(col: str) -> F.Column:
    return vector_to_array(F.col(col))
