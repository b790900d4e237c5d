"""Rolling two-component Hotelling T² against a trailing history of rows.

For a row x with ``history`` earlier rows in its series, let m and S be the
mean and sample covariance (divisor history - 1) of exactly those rows, and
(l_j, v_j) the ``k`` largest eigenpairs of S.  Then

    T²(x) = sum_j (v_j . (x - m))² / l_j

which needs no inverse and ignores eigenvector signs.  T² is null during
warm-up and when ``l_k <= 1e-12 * l_1`` (a flat or rank-deficient history).

The work runs as ``groupBy(series, chunk).applyInPandas``: rows are numbered
per series, each chunk carries the ``history`` rows before it, and each task
solves its rows' small eigenproblems in batches with NumPy.  A long series is
therefore spread over many tasks, and nothing materialises the per-row
history arrays in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType, TimestampType

from homesignal.operators.leading import leading_distance
from homesignal.operators.ordering import number_blocks, number_rows, overlapping_chunks, spread

HISTORY_ROWS = 360
COMPONENTS = 2
DEGENERATE_RATIO = 1e-12
INLIER_LIMIT = 1.0
# Hotelling limit for a new observation, history 360, 2 components, alpha 0.05,
# as published to four decimals: (W² - 1)/W * (alpha^(-2/(W-2)) - 1) = 6.0756.
OUTLIER_LIMIT = 6.0756


def hotelling_limit(history: int = HISTORY_ROWS, alpha: float = 0.05) -> float:
    """Exact two-component Hotelling limit for a new observation."""
    w = history
    return (w * w - 1) / w * (alpha ** (-2.0 / (w - 2)) - 1.0)


def running_moments(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and summed squared deviations of the first 1, 2, ... rows, which are the columns of ``x``.

    The squares are those of the lower triangle, pair by pair as in ``np.tril_indices``.
    Every step adds a square, so nothing cancels, and equal rows give exactly 0.
    """
    n = np.arange(1, x.shape[1] + 1)
    shifted = x - x[:, :1]
    mean = np.cumsum(shifted, axis=1) / n
    step = np.zeros_like(x)
    step[:, 1:] = (shifted[:, 1:] - mean[:, :-1]) * np.sqrt((n[1:] - 1) / n[1:])
    i, j = np.tril_indices(len(x))
    return x[:, :1] + mean, np.cumsum(step[i] * step[j], axis=1)


def window_t2(
    x: np.ndarray,
    targets: np.ndarray,
    history: int,
    k: int = COMPONENTS,
    ratio: float = DEGENERATE_RATIO,
) -> np.ndarray:
    """T² of rows ``targets`` of ``x`` against the ``history`` rows before each.

    ``x`` is (n, d) in series order; target indices ascend and are at least ``history``.
    Cut into blocks of ``history`` rows, each window is the end of one block and
    the beginning of the next.  Their running moments are merged, so a row costs
    the same however long the history is, and only rows of the window count.
    """
    x = np.ascontiguousarray(x.T)
    d = len(x)
    block, offset = np.divmod(np.asarray(targets) - history, history)
    i, j = np.tril_indices(d)
    away = np.empty((d, len(targets)))
    cov = np.empty((d, d, len(targets)))
    for b in np.unique(block):
        own = slice(*np.searchsorted(block, [b, b + 1]))
        after = offset[own]
        middle = (b + 1) * history
        end_mean, end_squares = (m[:, history - 1 - after] for m in running_moments(x[:, middle - history : middle][:, ::-1]))
        # A window that is one whole block takes no row of the next one: its weight is 0.
        next_mean, next_squares = (m[:, after - 1] for m in running_moments(x[:, middle : middle + history]))
        next_squares[:, after == 0] = 0.0
        gap = np.where(after == 0, 0.0, next_mean - end_mean)
        away[:, own] = x[:, targets[own]] - end_mean - gap * (after / history)
        gap *= np.sqrt(after * (history - after) / history)
        squares = (end_squares + next_squares + gap[i] * gap[j]) / (history - 1)
        for row, column, pair in zip(i, j, squares):
            cov[row, column, own] = cov[column, row, own] = pair
    return leading_distance(cov, away, k, ratio)


def _mapped(x: np.ndarray, matrix: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """offset + matrix . row, summed column by column so that equal rows stay exactly equal."""
    out = np.tile(np.asarray(offset, dtype=np.float64), (len(x), 1))
    for i in range(x.shape[1]):
        out += x[:, i, None] * matrix[:, i]
    return out


def _chunk_scorer(channels, carry, history, k, ratio, scaling):
    out_cols = [*carry, "seq", "history_rows", "t2"]

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq", kind="stable").reset_index(drop=True)
        own = pdf["own"].to_numpy(dtype=bool)
        seq = pdf["seq"].to_numpy(dtype=np.int64)
        x = pdf[list(channels)].to_numpy(dtype=np.float64)
        if scaling is not None:
            x = _mapped(x, *scaling)
        targets = np.flatnonzero(own & (seq >= history))
        if len(targets) and targets[0] < history:
            raise RuntimeError("chunk is missing history context rows")
        t2 = np.full(len(pdf), np.nan)
        t2[targets] = window_t2(x, targets, history, k, ratio)
        pdf["t2"] = t2
        pdf["history_rows"] = np.minimum(seq, history).astype(np.int32)
        return pdf.loc[own, out_cols]

    return score


def rolling_t2(
    df: DataFrame,
    channels: Sequence[str],
    by: Sequence[str] = ("unit_id",),
    order: Sequence[str] = ("ts", "reading_id"),
    carry: Sequence[str] = ("reading_id", "ts"),
    history: int = HISTORY_ROWS,
    k: int = COMPONENTS,
    chunk_rows: int = 4096,
    ratio: float = DEGENERATE_RATIO,
    scaling: tuple[np.ndarray, np.ndarray] | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Score every row of ``df`` (complete channels) against its trailing history.

    Rows that come with their ``block`` and ``place`` (see ``complete_medians``) are
    numbered by these, others by ``order``.  ``scaling``, a matrix and an offset, is
    applied to the channels before scoring; carried channels keep their values.
    With ``rows``, the number of rows in ``df``, tasks are sized by their work.

    Returns ``by`` + ``carry`` + ``seq``, ``history_rows`` (rows available,
    at most ``history``) and ``t2``.  ``carry`` columns pass through; select
    only what is needed before calling, since Spark cannot prune columns
    through a Python function.
    """
    by, carry, channels = list(by), list(carry), list(channels)
    if chunk_rows < history:
        raise ValueError("chunk_rows must be at least the history length")
    placed = {"block", "place"} <= set(df.columns)
    needed = df.select(*dict.fromkeys([*by, *carry, *channels, *(["block", "place"] if placed else order)]))
    numbered = number_blocks(needed, by) if placed else number_rows(needed, by, order)
    chunks = overlapping_chunks(numbered, "seq", chunk_rows, before=history)
    types = {f.name: f.dataType for f in df.schema.fields}
    ts_cols = [c for c in carry if isinstance(types[c], TimestampType)]
    # Timestamps cross into pandas as epoch microseconds: exact and zone-free.
    chunks = chunks.withColumns({c: F.unix_micros(F.col(c)) for c in ts_cols})
    keep = [*by, *[c for c in carry if c not in by]]
    fields = [StructField(c, LongType() if c in ts_cols else types[c]) for c in keep]
    schema = StructType(
        [*fields, StructField("seq", LongType()), StructField("history_rows", IntegerType()), StructField("t2", DoubleType())]
    )
    chunks = chunks.select(*keep, *[c for c in channels if c not in keep], "seq", "chunk", "own")
    if rows is not None:
        chunks = spread(chunks, [*by, "chunk"], rows)
    scored = chunks.groupBy(*by, "chunk").applyInPandas(_chunk_scorer(channels, keep, history, k, ratio, scaling), schema)
    return scored.withColumns({c: F.timestamp_micros(F.col(c)) for c in ts_cols})


def flag_events(
    scored: DataFrame,
    rule: str = "inlier",
    limit: float | None = None,
    warmup_label: int = 0,
    history: int = HISTORY_ROWS,
    out: str = "event",
) -> DataFrame:
    """Label scored rows.

    ``rule="inlier"`` marks T² < limit (default 1): readings close to the
    window mean.  ``rule="outlier"`` marks T² > limit (default the Hotelling
    limit for alpha 0.05).  Rows with fewer than ``history`` earlier rows get
    ``warmup_label``; rows with a null score get 0.
    """
    if rule == "inlier":
        lim = INLIER_LIMIT if limit is None else limit
        hit = F.col("t2") < lim
    elif rule == "outlier":
        lim = OUTLIER_LIMIT if limit is None else limit
        hit = F.col("t2") > lim
    else:
        raise ValueError(f"unknown rule {rule!r}")
    label = (
        F.when(F.col("history_rows") < history, F.lit(warmup_label))
        .when(F.col("t2").isNotNull() & hit, F.lit(1))
        .otherwise(F.lit(0))
    )
    return scored.withColumn(out, label.cast("int"))

