"""Calendar coverage: observed days, calendars, gaps and padding.

Days are UTC dates.  Every operator pre-aggregates rows to (key, day) first,
so later steps work on a table of keys x days, never on raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homesignal.functions.calendar import seconds_between, utc_date, utc_midnight


def observed_days(df: DataFrame, by: Sequence[str] = ("unit_id",), ts: str = "ts") -> DataFrame:
    """Distinct (key, day) pairs with at least one row, with the row count."""
    return df.groupBy(*by, utc_date(ts).alias("day")).agg(F.count(F.lit(1)).alias("n_rows"))


def time_coverage(df: DataFrame, by: Sequence[str] = ("unit_id",), ts: str = "ts") -> DataFrame:
    """First and last day, observed days and days without rows between them, per key."""
    days = observed_days(df, by, ts)
    return days.groupBy(*by).agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days_observed"),
    ).withColumn(
        "days_missing", (F.datediff("last_day", "first_day") + 1 - F.col("days_observed")).cast("long")
    )


def calendar_days(df: DataFrame, by: Sequence[str] = ("unit_id",), ts: str = "ts") -> DataFrame:
    """Every day from each key's first to last day, inclusive."""
    cov = time_coverage(df, by, ts)
    return cov.select(*by, F.explode(F.sequence("first_day", "last_day")).alias("day"))


def missing_days(df: DataFrame, by: Sequence[str] = ("unit_id",), ts: str = "ts") -> DataFrame:
    """Calendar days of each key without any row: calendar anti-joined with observed days."""
    days = observed_days(df, by, ts).select(*by, "day")
    return calendar_days(df, by, ts).join(days, [*by, "day"], "left_anti")


def pad_calendar(
    frames: DataFrame,
    fill: Sequence[str],
    by: Sequence[str] = ("unit_id",),
    ts: str = "ts",
    mode: str = "midnight",
) -> DataFrame:
    """Add zero rows to each key's calendar and zero-fill nulls in ``fill``.

    ``mode="midnight"`` adds a row at 00:00 of every calendar day that has no
    row at exactly midnight (the classic calendar join at midnight, which also
    pads observed days); ``mode="missing"`` adds one only to days without any
    row.  Instead of a full outer join of all rows with the calendar, only the
    calendar (keys x days) is anti-joined and unioned, so rows are not
    shuffled for the padding.
    """
    cal = calendar_days(frames, by, ts)
    if mode == "midnight":
        present = frames.where(F.col(ts) == utc_midnight(utc_date(ts))).select(*by, utc_date(ts).alias("day")).distinct()
    elif mode == "missing":
        present = observed_days(frames, by, ts).select(*by, "day")
    else:
        raise ValueError(f"unknown padding mode {mode!r}")
    types = dict(frames.dtypes)
    pads = cal.join(present, [*by, "day"], "left_anti").select(
        *by,
        utc_midnight("day").alias(ts),
        *[F.lit(0).cast(types[c]).alias(c) for c in fill],
    )
    filled = frames.select(*by, ts, *[F.coalesce(F.col(c), F.lit(0).cast(types[c])).alias(c) for c in fill])
    return filled.unionByName(pads)


def gaps(instants: DataFrame, by: Sequence[str] = ("unit_id",), ts: str = "ts", min_seconds: float = 1800.0) -> DataFrame:
    """Consecutive distinct instants of a key more than ``min_seconds`` apart.

    Gaps inside a day come from ``lag`` within (key, day) partitions; gaps
    across days compare each observed day's first instant with the previous
    observed day's last one, on the small per-day table.  No task holds a
    whole series.
    """
    day = "_gap_day"
    points = instants.select(*by, ts).distinct().withColumn(day, utc_date(ts))
    within = Window.partitionBy(*by, day).orderBy(ts)
    inner = points.select(*by, F.lag(ts).over(within).alias("gap_start"), F.col(ts).alias("gap_end"))
    daily = points.groupBy(*by, day).agg(F.min(ts).alias("first"), F.max(ts).alias("last"))
    across = daily.select(
        *by, F.lag("last").over(Window.partitionBy(*by).orderBy(day)).alias("gap_start"), F.col("first").alias("gap_end")
    )
    both = inner.unionByName(across).where(F.col("gap_start").isNotNull())
    return both.withColumn("gap_s", seconds_between("gap_end", "gap_start")).where(F.col("gap_s") > min_seconds)
