"""Joining runs of flagged rows into episodes without one task per series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homesignal.functions.calendar import seconds_between, utc_date


def join_episodes(
    flagged: DataFrame, flag: str, max_gap_s: float, by: Sequence[str] = ("unit_id",), order: Sequence[str] = ("ts", "reading_id")
) -> DataFrame:
    """The longest runs of consecutive flagged rows whose neighbours lie at most ``max_gap_s`` seconds apart.

    Returns ``by``, ``first_id`` (last ``order`` column of the first row),
    ``started_at``, ``ended_at`` and ``n_readings``.  Runs are found within each key's
    UTC days.  Only the pieces at a day's ends can belong together, two a day at
    most; they are joined in one window per key, which stays small for a key that
    holds most of the rows.
    """
    by, (ts, row_id) = list(by), order
    in_day = Window.partitionBy(*by, "day").orderBy(*order)
    so_far = in_day.rowsBetween(Window.unboundedPreceding, 0)
    rows = flagged.select(*by, *order, (F.col(flag) == 1).alias("on"), utc_date(ts).alias("day"))
    follows = F.lag("on").over(in_day) & (seconds_between(F.col(ts), F.lag(ts).over(in_day)) <= max_gap_s)
    rows = rows.select(
        "*",
        F.lag("on").over(in_day).isNull().alias("opens"),
        F.lead("on").over(in_day).isNull().alias("closes"),
        (F.col("on") & ~F.coalesce(follows, F.lit(False))).alias("begins"),
    )
    rows = rows.withColumn("piece", F.count_if("begins").over(so_far))

    def gathered(parts: DataFrame, keys: list[str], n) -> DataFrame:
        return parts.groupBy(*keys).agg(
            F.min("first").alias("first"),
            F.max("ended_at").alias("ended_at"),
            F.sum(n).alias("n_readings"),
            F.max("opens").alias("opens"),
            F.max("closes").alias("closes"),
        )

    single = rows.where("on").select("*", F.struct(F.col(ts).alias("at"), F.col(row_id).alias("id")).alias("first"), F.col(ts).alias("ended_at"))
    pieces = gathered(single, [*by, "day", "piece"], F.lit(1))
    inner = pieces.where(~F.col("opens") & ~F.col("closes"))
    in_order = Window.partitionBy(*by).orderBy("first")
    near = seconds_between(F.col("first.at"), F.lag("ended_at").over(in_order)) <= max_gap_s
    goes_on = F.coalesce(F.col("opens") & F.lag("closes").over(in_order) & near, F.lit(False))
    edges = pieces.where(F.col("opens") | F.col("closes")).withColumn("begins", ~goes_on)
    edges = edges.withColumn("piece", F.count_if("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    whole = inner.select(*by, "first", "ended_at", "n_readings").unionByName(
        gathered(edges, [*by, "piece"], F.col("n_readings")).select(*by, "first", "ended_at", "n_readings")
    )
    return whole.select(*by, F.col("first.id").alias("first_id"), F.col("first.at").alias("started_at"), "ended_at", "n_readings")
