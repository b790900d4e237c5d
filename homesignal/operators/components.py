"""Principal components of standardized channels: the environmental noise model.

The model is the eigen-decomposition of the channels' correlation matrix over
an empty-home baseline.  Components are ordered by decreasing eigenvalue and
each unit eigenvector is signed so that its largest-magnitude loading is
positive, which makes saved models reproducible.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from homesignal.operators.scaling import moment_columns, moments_from_row, pooled_moments

MODEL_SCHEMA = StructType(
    [
        StructField("component", IntegerType()),
        StructField("channel", StringType()),
        StructField("loading", DoubleType()),
        StructField("eigenvalue", DoubleType()),
    ]
)


def signed_eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors (columns), largest entry positive."""
    evals, evecs = np.linalg.eigh(matrix)
    order = np.argsort(evals)[::-1]
    evals, evecs = evals[order], evecs[:, order]
    pick = np.argmax(np.abs(evecs), axis=0)
    signs = np.sign(evecs[pick, np.arange(evecs.shape[1])])
    signs[signs == 0] = 1.0
    return evals, evecs * signs


@dataclass(frozen=True)
class NoiseModel:
    channels: tuple[str, ...]
    eigenvalues: np.ndarray  # (k,)
    loadings: np.ndarray  # (d, k); column j is component j + 1

    @classmethod
    def from_correlation(cls, channels: Sequence[str], corr: np.ndarray) -> "NoiseModel":
        evals, evecs = signed_eigen(corr)
        return cls(tuple(channels), evals, evecs)

    def axis(self, component: int = 1) -> np.ndarray:
        return self.loadings[:, component - 1]

    def rows(self) -> list[tuple[int, str, float, float]]:
        return [
            (j + 1, c, float(self.loadings[i, j]), float(self.eigenvalues[j]))
            for j in range(self.loadings.shape[1])
            for i, c in enumerate(self.channels)
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows(), MODEL_SCHEMA)

    @classmethod
    def from_rows(cls, rows, channels: Sequence[str] | None = None) -> "NoiseModel":
        """Rebuild a model from (component, channel, loading, eigenvalue) rows, binding channels by name."""
        pdf = pd.DataFrame([tuple(r) for r in rows], columns=["component", "channel", "loading", "eigenvalue"])
        names = list(channels) if channels is not None else list(dict.fromkeys(pdf.sort_values("component")["channel"]))
        missing = set(names) - set(pdf["channel"])
        if missing:
            raise ValueError(f"saved model lacks channels {sorted(missing)}")
        wide = pdf.pivot(index="channel", columns="component", values="loading").loc[names]
        evals = pdf.groupby("component")["eigenvalue"].first().sort_index().to_numpy()
        return cls(tuple(names), evals, wide.sort_index(axis=1).to_numpy())


def fit_noise_model(df: DataFrame, channels: Sequence[str]) -> NoiseModel:
    """Fit the model on complete rows of ``df`` (all keys pooled)."""
    return NoiseModel.from_correlation(channels, pooled_moments(df, channels).correlation())


def fit_noise_models_by(df: DataFrame, channels: Sequence[str], by: str, min_rows: int = 10) -> DataFrame:
    """One model per key, fitted where the data lives.

    A grouped aggregate computes each key's moments (one small row per key)
    and ``applyInPandas`` solves each key's d x d eigenproblem, so no
    per-key statistics are collected on the driver.
    """
    channels = list(channels)
    stats = df.groupBy(by).agg(*moment_columns(channels)).where(F.col("n") >= min_rows)
    schema = StructType([StructField(by, LongType()), *MODEL_SCHEMA.fields])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        # The key is read from its own column: a row of mixed numbers is all floats.
        for key, (_, row) in zip(pdf[by].tolist(), pdf.drop(columns=by).iterrows()):
            model = NoiseModel.from_correlation(channels, moments_from_row(row, channels).correlation())
            out += [(key, *r) for r in model.rows()]
        return pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return stats.groupBy(by).applyInPandas(solve, schema)


def captured_variance_by(df: DataFrame, model: NoiseModel, by: str) -> DataFrame:
    """Share of each key's standardized variance along the model's first axis, and the most any axis could hold.

    Both shares are null for a single row and where no channel varies.
    """
    channels, axis = list(model.channels), model.axis(1)
    stats = df.groupBy(by).agg(*moment_columns(channels))

    def measure(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in parts:
            shares = []
            for _, row in pdf.drop(columns=by).iterrows():
                corr = moments_from_row(row.where(row.notna(), None), channels).correlation()
                total = np.trace(corr)
                shares.append((axis @ corr @ axis / total, np.linalg.eigvalsh(corr)[-1] / total) if total > 0 else (None, None))
            found = pd.DataFrame(shares, columns=["shared_share", "own_share"], dtype="float64")
            yield pd.concat([pdf[[by, "n"]].reset_index(drop=True), found], axis=1)

    return stats.mapInPandas(measure, f"{by} long, n long, shared_share double, own_share double")


def component_scores(df: DataFrame, model: NoiseModel, prefix: str = "pc") -> DataFrame:
    """Scores s = zV of standardized channels, no further centring."""
    v = model.loadings
    exprs = {}
    for j in range(v.shape[1]):
        total = F.lit(0.0)
        for i, c in enumerate(model.channels):
            total = total + F.col(c) * F.lit(float(v[i, j]))
        exprs[f"{prefix}{j + 1}"] = total
    return df.withColumns(exprs)


def removal_matrix(model: NoiseModel, drop: Sequence[int] = (1,)) -> np.ndarray:
    """P = I - sum over dropped components of v vᵀ, so z' = P z."""
    d = len(model.channels)
    p = np.eye(d)
    for comp in drop:
        v = model.axis(comp)
        p -= np.outer(v, v)
    return p


def reconstruct(scores: DataFrame, model: NoiseModel, mean, std, prefix: str = "pc") -> DataFrame:
    """Back to sensor units from component scores: x = (s Vᵀ) * std + mean, per channel."""
    v = model.loadings
    exprs = {}
    for i, c in enumerate(model.channels):
        total = F.lit(0.0)
        for j in range(v.shape[1]):
            total = total + F.col(f"{prefix}{j + 1}") * F.lit(float(v[i, j]))
        exprs[c] = total * F.lit(float(std[i])) + F.lit(float(mean[i]))
    return scores.withColumns(exprs)
