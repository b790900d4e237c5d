"""Resolving repeated deliveries of readings and frames."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesignal.functions.values import nan_as_null
from homesignal.sources.schemas import GAS_CHANNELS


def latest_delivery(df: DataFrame, key: str = "reading_id", version: str = "received_at") -> DataFrame:
    """One row per ``key``: the delivery with the latest ``version`` wins.

    The whole row travels as one struct through ``max_by``, so the columns of
    the winner always come from the same delivery.  Few readings are delivered
    twice, so rows are shuffled as they are and sorted by key only once, where
    they meet; keys are readings, never hot, so the shuffle is balanced.  The output comes sorted by key, and since reading
    ids follow each logger's sequence, later per-unit time sorts receive
    nearly ordered input.  Select the needed columns first: wide free-text
    columns then never leave the scan.
    """
    cols = df.columns
    return (
        df.repartition(key)
        .groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.col(version)).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in cols])
    )


def undecided_keys(df: DataFrame, key: str = "reading_id", version: str = "received_at") -> DataFrame:
    """The keys that leave ``latest_delivery`` something to decide: delivered repeatedly, or never with a version."""
    deliveries = df.select(key, version).where(F.col(key).isNotNull()).repartition(key).groupBy(key)
    counted = deliveries.agg(F.count(F.lit(1)).alias("n"), F.count(version).alias("dated"))
    return counted.where((F.col("n") > 1) | (F.col("dated") == 0)).select(key)


def latest_of_undecided(
    df: DataFrame,
    undecided: DataFrame,
    key: str = "reading_id",
    version: str = "received_at",
    store: Callable[[DataFrame], DataFrame] = lambda decided: decided,
) -> DataFrame:
    """``latest_delivery`` of ``df`` when few keys are ``undecided`` (see ``undecided_keys``).

    These are sent to every executor.  All other rows stay where they are read,
    neither shuffled nor sorted.  ``store`` may write the few decided rows and read them
    back, so that a result used repeatedly decides only once.
    """
    undecided = F.broadcast(undecided)
    single = df.where(F.col(key).isNotNull()).join(undecided, key, "left_anti")
    several = df.join(undecided, key, "left_semi").unionByName(df.where(F.col(key).isNull()))
    return single.unionByName(store(latest_delivery(several, key, version)))


def earliest_delivery(df: DataFrame, key: str = "reading_id", version: str = "received_at") -> DataFrame:
    """One row per ``key``: the first delivery (earliest ``version``)."""
    cols = df.columns
    return (
        df.groupBy(key)
        .agg(F.min_by(F.struct(*cols), F.col(version)).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in cols])
    )


def channels_nan_as_null(df: DataFrame, channels: Sequence[str] = GAS_CHANNELS) -> DataFrame:
    return df.withColumns({c: nan_as_null(c) for c in channels})


def clean_readings(gas: DataFrame, channels: Sequence[str] = GAS_CHANNELS, columns: Sequence[str] | None = None) -> DataFrame:
    """Readings as analysed: latest delivery per reading, NaN treated as null.

    ``columns`` limits the output (and the scan) to those columns.
    """
    if columns is not None:
        keep = list(dict.fromkeys(["reading_id", "received_at", *columns]))
        gas = gas.select(*keep)
        channels = [c for c in channels if c in keep]
        return channels_nan_as_null(latest_delivery(gas), channels).select(*columns)
    return channels_nan_as_null(latest_delivery(gas), channels)


def distinct_frames(presence: DataFrame) -> DataFrame:
    """Motion frames with exact repeats removed (nulls equal nulls)."""
    return presence.dropDuplicates()
