"""Hourly and daily activity summaries of events and motion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homesignal.functions.calendar import utc_date, utc_hour
from homesignal.functions.values import flag_sum

HOURS = list(range(24))
HOUR_COLUMNS = [f"h{h:02d}" for h in HOURS]


def hourly_events(labelled: DataFrame, by: Sequence[str] = ("unit_id",), ts: str = "ts", event: str = "event") -> DataFrame:
    """Rows and events (label 1) per key, UTC date and hour that has rows."""
    return (
        labelled.groupBy(*by, utc_date(ts).alias("date"), utc_hour(ts).alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_readings"), F.count_if(F.col(event) == 1).alias("n_events"))
    )


def activity_map(labelled: DataFrame, by: Sequence[str] = (), ts: str = "ts", event: str = "event") -> DataFrame:
    """Date x hour map of events: one row per key and date with a row, columns h00..h23.

    All 24 hour columns always exist and hold 0 where there was no event.  The
    map is one hash aggregate of 24 conditional counts -- the pivot with its
    values listed up front -- so no extra job discovers the hours and the
    partial aggregation happens before the shuffle.
    """
    hour = utc_hour(ts)
    hit = F.col(event) == 1
    return labelled.groupBy(*by, utc_date(ts).alias("date")).agg(
        *[F.count_if(hit & (hour == h)).alias(name) for h, name in zip(HOURS, HOUR_COLUMNS)]
    )


def hourly_flag_activity(frames: DataFrame, rooms: Sequence[str], by: Sequence[str] = ("unit_id",), ts: str = "ts") -> DataFrame:
    """Per key, UTC date and hour with a frame: summed room flags and row count."""
    return frames.groupBy(*by, utc_date(ts).alias("date"), utc_hour(ts).alias("hour")).agg(
        F.sum(flag_sum(rooms)).cast("long").alias("activity"), F.count(F.lit(1)).alias("n_rows")
    )


def daily_presence(frames: DataFrame, rooms: Sequence[str], by: Sequence[str] = ("unit_id",), ts: str = "ts") -> DataFrame:
    """Per key and UTC day, for each room the number of rows whose flag is exactly 1."""
    return frames.groupBy(*by, utc_date(ts).alias("day")).agg(
        *[F.count_if(F.col(r) == 1).alias(f"{r}_presence") for r in rooms]
    )


def routine_deviation(
    hourly: DataFrame,
    value: str,
    by: Sequence[str] = ("unit_id",),
    days: int = 14,
    limit: float = 3.0,
) -> DataFrame:
    """Compare each (key, date, hour) value with the same hour on up to ``days`` earlier dates present.

    The reference set is the previous ``days`` rows of the same key and hour
    of day (dates present, not calendar days).  ``z`` is null with fewer than
    two reference rows or a zero deviation; ``flagged`` is ``|z| > limit``.
    A (key, hour) partition holds one row per observed day, so it stays small.
    """
    ref = Window.partitionBy(*by, "hour").orderBy("date").rowsBetween(-days, -1)
    x = F.col(value)
    out = hourly.select(
        *by,
        "date",
        "hour",
        x,
        F.count(x).over(ref).cast("int").alias("ref_rows"),
        F.avg(x).over(ref).alias("ref_mean"),
        F.stddev_samp(x).over(ref).alias("ref_sd"),
    )
    z = F.when((F.col("ref_rows") >= 2) & (F.col("ref_sd") > 0), (x - F.col("ref_mean")) / F.col("ref_sd"))
    return out.withColumn("z", z).withColumn("flagged", F.coalesce(F.abs(F.col("z")) > limit, F.lit(False)))
