"""Channel moments, scalers and standardization.

Only statistics of size O(d²) ever reach the driver: one global (or per key)
aggregate computes counts, means, deviations and covariances in a single
pass, with Spark's numerically stable merge of partial moments.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Pooled first and second moments of d channels over n complete rows."""

    channels: tuple[str, ...]
    n: int
    mean: np.ndarray
    cov: np.ndarray  # sample covariance, divisor n - 1

    @property
    def std(self) -> np.ndarray:
        return np.sqrt(np.clip(np.diag(self.cov), 0.0, None))

    def correlation(self) -> np.ndarray:
        """Covariance of the standardized channels: correlations, with 0 for constant channels."""
        sd = self.std
        inv = np.divide(1.0, sd, out=np.zeros_like(sd), where=sd > 0)
        return self.cov * np.outer(inv, inv)


def pair_name(i: str, j: str) -> str:
    return f"cov__{i}__{j}"


def moment_columns(channels: Sequence[str]) -> list[Column]:
    cols = [F.count(F.lit(1)).alias("n")]
    cols += [F.avg(c).alias(f"mean__{c}") for c in channels]
    cols += [F.var_samp(c).alias(pair_name(c, c)) for c in channels]
    cols += [F.covar_samp(a, b).alias(pair_name(a, b)) for a, b in combinations(channels, 2)]
    return cols


def moments_from_row(row: Mapping, channels: Sequence[str]) -> Moments:
    d = len(channels)
    cov = np.zeros((d, d))
    for i, a in enumerate(channels):
        for j in range(i, d):
            v = row[pair_name(a, channels[j])]
            cov[i, j] = cov[j, i] = 0.0 if v is None else v
    mean = np.array([row[f"mean__{c}"] if row[f"mean__{c}"] is not None else np.nan for c in channels])
    return Moments(tuple(channels), int(row["n"]), mean, cov)


def merged_moments(parts: Iterable[tuple[int, np.ndarray, np.ndarray]], d: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, mean and summed squared deviations (d x d) of several parts together."""
    n, mean, squares = 0, np.zeros(d), np.zeros((d, d))
    for m, other, more in parts:
        if m:
            gap = other - mean
            squares = squares + more + np.outer(gap, gap) * (n * m / (n + m))
            mean = mean + gap * (m / (n + m))
            n += m
    return n, mean, squares


def row_moments(x: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, mean and summed squared deviations (d x d) of at least one row."""
    # Shifted by its first row, a channel that never changes has no deviation at all.
    mean = x[0] + (x - x[0]).mean(axis=0)
    return len(x), mean, (x - mean).T @ (x - mean)


def _pooled(df: DataFrame, channels: Sequence[str], parts_of: Callable[[pd.DataFrame], Iterable[tuple[int, np.ndarray, np.ndarray]]]) -> Moments:
    """The moments that ``parts_of`` gives for pieces of ``df``, merged; each partition sends one row of O(d²) numbers."""
    d = len(channels)

    def measure(pieces: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, mean, squares = merged_moments((part for pdf in pieces if len(pdf) for part in parts_of(pdf)), d)
        yield pd.DataFrame({"n": [n], "mean": [mean], "squares": [squares.ravel()]})

    rows = df.mapInPandas(measure, "n long, mean array<double>, squares array<double>").collect()
    n, mean, squares = merged_moments(((r["n"], np.array(r["mean"]), np.reshape(r["squares"], (d, d))) for r in rows), d)
    return Moments(tuple(channels), n, mean if n else np.full(d, np.nan), squares / max(n - 1, 1))


def pooled_moments(df: DataFrame, channels: Sequence[str]) -> Moments:
    """Moments of complete rows pooled over all keys."""
    return _pooled(df.select(*channels), channels, lambda pdf: [row_moments(pdf.to_numpy(dtype=np.float64))])


def noted_moments(df: DataFrame, channels: Sequence[str], noted: str = "moments") -> Moments:
    """Pooled moments from a column that holds, once for each group of rows, its ``row_moments`` in one array."""
    d = len(channels)

    def parts(pdf: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        return ((int(v[0]), np.array(v[1 : d + 1]), np.reshape(v[d + 1 :], (d, d))) for v in pdf[noted])

    return _pooled(df.select(noted).where(F.col(noted).isNotNull()), channels, parts)


def scaler_frame(df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """One row per channel: mean, sample standard deviation and n of the rows given."""
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(channels)],
        *[F.stddev_samp(c).alias(f"s_{i}") for i, c in enumerate(channels)],
    )
    pairs = ", ".join(f"'{c}', m_{i}, s_{i}" for i, c in enumerate(channels))
    return stats.selectExpr(f"stack({len(channels)}, {pairs}) as (channel, mean, stddev)", "n")


def standardize(df: DataFrame, mean: Mapping[str, float], std: Mapping[str, float]) -> DataFrame:
    """z = (x - mean) / std per channel; 0 where std is 0; null stays null."""
    exprs = {}
    for c, m in mean.items():
        s = std[c]
        if s is None or not np.isfinite(s) or s == 0:
            exprs[c] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            exprs[c] = (F.col(c) - F.lit(float(m))) / F.lit(float(s))
    return df.withColumns(exprs)


def affine(df: DataFrame, channels: Sequence[str], matrix: np.ndarray, offset: np.ndarray, out: Sequence[str]) -> DataFrame:
    """out_j = offset_j + sum_i matrix[j, i] * channels_i, as native expressions.

    The matrix is a constant of the plan, so each output is a fused sum of
    products inside whole-stage code generation.
    """
    exprs = {}
    for j, name in enumerate(out):
        total = F.lit(float(offset[j]))
        for i, c in enumerate(channels):
            w = float(matrix[j, i])
            if w != 0.0:
                total = total + F.col(c) * F.lit(w)
        exprs[name] = total
    return df.withColumns(exprs)
