"""Daily summaries of channels that merge into the moments of any period.

A summary holds the number of rows, the mean of each channel and the centred sums of
products of each pair.  Summaries of any days add up without loss of precision, so a
noise model for a new period needs the days' summaries, never their readings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from homesignal.functions.calendar import utc_date
from homesignal.operators.scaling import Moments, moment_columns, pair_name

#: A channel whose deviation is this small beside its mean differs by rounding only.
ROUNDING = 1e-12
SUMMARY = [StructField("n", LongType()), StructField("mean", ArrayType(DoubleType())), StructField("products", ArrayType(DoubleType()))]


def daily_moments(rows: DataFrame, channels: Sequence[str], by: Sequence[str] = ("unit_id",)) -> DataFrame:
    """One summary (``n``, ``mean``, ``products``) per key and UTC date of complete rows."""
    stats = rows.groupBy(*by, utc_date("ts").alias("date")).agg(*moment_columns(channels))
    product = lambda a, b: F.coalesce(F.col(pair_name(*sorted((a, b), key=channels.index))), F.lit(0.0)) * (F.col("n") - 1)
    return stats.select(
        *by,
        "date",
        "n",
        F.array(*[f"mean__{c}" for c in channels]).alias("mean"),
        F.array(*[product(a, b) for a in channels for b in channels]).alias("products"),
    )


def merged(summaries: pd.DataFrame, channels: Sequence[str]) -> Moments:
    """The moments of all rows behind the summaries."""
    n = summaries["n"].to_numpy(dtype=np.float64)
    means = np.stack(summaries["mean"].to_numpy())
    mean = n @ means / n.sum()
    apart = means - mean
    products = np.stack(summaries["products"].to_numpy()).sum(axis=0).reshape(len(channels), -1) + (apart * n[:, None]).T @ apart
    still = np.sqrt(np.diag(products) / n.sum()) <= ROUNDING * np.abs(mean)
    products[still], products[:, still] = 0.0, 0.0
    return Moments(tuple(channels), int(n.sum()), mean, products / max(n.sum() - 1, 1))


def _of_groups(summaries: DataFrame, by: Sequence[str], fields: list[StructField], body: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    by = list(by)

    def run(group: pd.DataFrame) -> pd.DataFrame:
        out = body(group)
        for i, key in enumerate(by):
            out.insert(i, key, pd.Series([group[key].iloc[0]] * len(out), index=out.index, dtype=group[key].dtype))
        return out

    return summaries.groupBy(*by).applyInPandas(run, StructType([*[summaries.schema[key] for key in by], *fields]))


def merge_moments(summaries: DataFrame, channels: Sequence[str], by: Sequence[str]) -> DataFrame:
    """One summary per ``by`` key from all of its summaries."""

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        m = merged(group, channels)
        return pd.DataFrame({"n": [m.n], "mean": [m.mean], "products": [(m.cov * max(m.n - 1, 1)).ravel()]})

    return _of_groups(summaries.select(*by, "n", "mean", "products"), by, SUMMARY, merge)


def from_moments(
    summaries: DataFrame, channels: Sequence[str], by: Sequence[str], fields: list[StructField], body: Callable[[Moments], pd.DataFrame]
) -> DataFrame:
    """Rows that ``body`` derives from each key's merged moments."""
    return _of_groups(summaries.select(*by, "n", "mean", "products"), by, fields, lambda group: body(merged(group, channels)))
