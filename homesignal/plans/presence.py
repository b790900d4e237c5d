"""Motion-sensor profiling: quality, coverage, padding, presence and routines.

Frames are the distinct rows of the presence table (exact repeats count
once).  The padded table follows the project's calendar join at midnight:
every calendar day without a frame at exactly 00:00 UTC gains a zero row,
and null flags become 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesignal.functions.calendar import utc_date, utc_hour
from homesignal.functions.values import flag_sum
from homesignal.operators import activity
from homesignal.operators.coverage import missing_days, pad_calendar, time_coverage
from homesignal.operators.deliveries import distinct_frames
from homesignal.operators.profiles import null_profile, pairwise_correlation, value_pair_counts
from homesignal.sources import tables
from homesignal.sources.schemas import ROOMS

FILLED = [*ROOMS, "battery_pct"]
UTC_DAY = "CAST(ts AT TIME ZONE 'UTC' AS DATE)"
UTC_HOUR = "CAST(hour(ts AT TIME ZONE 'UTC') AS INTEGER)"


def frames(spark: SparkSession, root: str) -> DataFrame:
    return distinct_frames(tables.presence_readings(spark, root))


def padded(spark: SparkSession, root: str, mode: str = "midnight") -> DataFrame:
    return pad_calendar(frames(spark, root), FILLED, mode=mode)


def pad_presence_midnight(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Frames plus a zero row at midnight of every calendar day lacking a midnight frame; nulls as 0."""
    out = padded(spark, root, "midnight")
    if output_path is not None:
        out.withColumn("day", utc_date("ts")).write.mode("overwrite").partitionBy("day").parquet(output_path)
    return out


def pad_presence_missing_days(spark: SparkSession, root: str) -> DataFrame:
    """Frames with nulls as 0, plus a zero row at midnight of each calendar day without frames."""
    return padded(spark, root, "missing")


DISTINCT_FRAMES_SQL = "SELECT DISTINCT * FROM presence_readings"

PAD_PRESENCE_MIDNIGHT_SQL = f"""
WITH f AS ({DISTINCT_FRAMES_SQL}),
cal AS (SELECT unit_id, CAST(unnest(generate_series(min({UTC_DAY}), max({UTC_DAY}), INTERVAL 1 DAY)) AS DATE) AS day FROM f GROUP BY unit_id),
mid AS (SELECT DISTINCT unit_id, {UTC_DAY} AS day FROM f WHERE ts = CAST({UTC_DAY} AS TIMESTAMP) AT TIME ZONE 'UTC')
SELECT unit_id, ts, {", ".join(f"coalesce({r}, 0) AS {r}" for r in ROOMS)}, coalesce(battery_pct, 0) AS battery_pct FROM f
UNION ALL
SELECT unit_id, CAST(day AS TIMESTAMP) AT TIME ZONE 'UTC' AS ts, {", ".join(f"0 AS {r}" for r in ROOMS)}, 0.0 AS battery_pct
FROM (SELECT unit_id, day FROM cal EXCEPT SELECT unit_id, day FROM mid)
"""

PAD_PRESENCE_MISSING_DAYS_SQL = f"""
WITH f AS ({DISTINCT_FRAMES_SQL}),
obs AS (SELECT DISTINCT unit_id, {UTC_DAY} AS day FROM f),
cal AS (SELECT unit_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM obs GROUP BY unit_id)
SELECT unit_id, ts, {", ".join(f"coalesce({r}, 0) AS {r}" for r in ROOMS)}, coalesce(battery_pct, 0) AS battery_pct FROM f
UNION ALL
SELECT unit_id, CAST(day AS TIMESTAMP) AT TIME ZONE 'UTC' AS ts, {", ".join(f"0 AS {r}" for r in ROOMS)}, 0.0 AS battery_pct
FROM (SELECT unit_id, day FROM cal EXCEPT SELECT unit_id, day FROM obs)
"""


def presence_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values in every column but unit_id, over the table as delivered."""
    p = tables.presence_readings(spark, root)
    return null_profile(p, [c for c in p.columns if c != "unit_id"])


PRESENCE_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL{' OR isnan(battery_pct)' if c == 'battery_pct' else ''}) AS n_missing FROM presence_readings"
    for c in ["ts", *ROOMS, "battery_pct"]
)


def presence_coverage(spark: SparkSession, root: str) -> DataFrame:
    """First and last UTC day, observed days and days without frames, per unit."""
    return time_coverage(tables.presence_readings(spark, root).select("unit_id", "ts"))


PRESENCE_COVERAGE_SQL = f"""
SELECT unit_id, min(d) AS first_day, max(d) AS last_day, count(DISTINCT d) AS days_observed,
       CAST(date_diff('day', min(d), max(d)) + 1 - count(DISTINCT d) AS BIGINT) AS days_missing
FROM (SELECT unit_id, {UTC_DAY} AS d FROM presence_readings) GROUP BY unit_id
"""


def presence_missing_days(spark: SparkSession, root: str) -> DataFrame:
    """Days between a unit's first and last frame day on which its hub sent nothing."""
    return missing_days(tables.presence_readings(spark, root).select("unit_id", "ts"))


PRESENCE_MISSING_DAYS_SQL = f"""
WITH d AS (SELECT DISTINCT unit_id, {UTC_DAY} AS day FROM presence_readings),
cal AS (SELECT unit_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d GROUP BY unit_id)
SELECT unit_id, day FROM cal EXCEPT SELECT unit_id, day FROM d
"""


def presence_readings_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct frames per unit and UTC day, before padding."""
    return frames(spark, root).groupBy("unit_id", utc_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("n_frames"))


PRESENCE_READINGS_PER_DAY_SQL = f"""
SELECT unit_id, {UTC_DAY} AS day, count(*) AS n_frames FROM ({DISTINCT_FRAMES_SQL}) GROUP BY 1, 2
"""


def daily_presence(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Per unit, calendar day and room: padded rows whose flag is exactly 1."""
    out = activity.daily_presence(padded(spark, root), ROOMS)
    if output_path is not None:
        out.orderBy("unit_id", "day").write.mode("overwrite").parquet(output_path)
    return out


DAILY_PRESENCE_SQL = f"""
SELECT unit_id, {UTC_DAY} AS day, {", ".join(f"count(*) FILTER (WHERE {r} = 1) AS {r}_presence" for r in ROOMS)}
FROM ({PAD_PRESENCE_MIDNIGHT_SQL}) GROUP BY 1, 2
"""


def hourly_activity(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Per unit, UTC date and hour of the padded table: summed room flags and rows."""
    out = activity.hourly_flag_activity(padded(spark, root), ROOMS)
    if output_path is not None:
        out.write.mode("overwrite").parquet(output_path)
    return out


HOURLY_ACTIVITY_SQL = f"""
SELECT unit_id, {UTC_DAY} AS date, {UTC_HOUR} AS hour, CAST(sum({" + ".join(ROOMS)}) AS BIGINT) AS activity, count(*) AS n_rows
FROM ({PAD_PRESENCE_MIDNIGHT_SQL}) GROUP BY 1, 2, 3
"""


def multi_zone_rows(spark: SparkSession, root: str) -> DataFrame:
    """Frames whose flags (null as 0) add up to more than 1, with UTC date and hour."""
    f = frames(spark, root).withColumn("activity", flag_sum(ROOMS).cast("int"))
    return f.where(F.col("activity") > 1).select("unit_id", "ts", utc_date("ts").alias("date"), utc_hour("ts").alias("hour"), "activity")


MULTI_ZONE_ROWS_SQL = f"""
SELECT unit_id, ts, {UTC_DAY} AS date, {UTC_HOUR} AS hour, CAST({" + ".join(f"coalesce({r}, 0)" for r in ROOMS)} AS INTEGER) AS activity
FROM ({DISTINCT_FRAMES_SQL}) WHERE {" + ".join(f"coalesce({r}, 0)" for r in ROOMS)} > 1
"""


def presence_correlation(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Pearson correlation of every room pair per unit over its padded rows."""
    out = pairwise_correlation(padded(spark, root), ROOMS, by=["unit_id"], complete_pairs=False)
    if output_path is not None:
        out.write.mode("overwrite").parquet(output_path)
    return out


def presence_pair_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Joint counts of flag values for every room pair over the padded table, all units pooled."""
    return value_pair_counts(padded(spark, root), ROOMS)


def presence_routine_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per unit, UTC hour of day and room: frames, frames with the room occupied, and their share."""
    f = frames(spark, root)
    wide = f.groupBy("unit_id", utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_frames"), *[F.count_if(F.col(r) == 1).alias(f"p{i}") for i, r in enumerate(ROOMS)]
    )
    body = ", ".join(f"'{r}', p{i}" for i, r in enumerate(ROOMS))
    return wide.selectExpr("unit_id", "hour", f"stack({len(ROOMS)}, {body}) as (room, n_present)", "n_frames").select(
        "unit_id", "hour", "room", "n_frames", "n_present", (F.col("n_present") / F.col("n_frames")).alias("share")
    )


PRESENCE_ROUTINE_PROFILE_SQL = f"""
WITH f AS ({DISTINCT_FRAMES_SQL}),
l AS ({" UNION ALL ".join(f"SELECT unit_id, {UTC_HOUR} AS hour, '{r}' AS room, {r} AS v FROM f" for r in ROOMS)})
SELECT unit_id, hour, room, count(*) AS n_frames, count(*) FILTER (WHERE v = 1) AS n_present,
       count(*) FILTER (WHERE v = 1) / count(*) AS share
FROM l GROUP BY 1, 2, 3
"""


def routine_deviation(spark: SparkSession, root: str, days: int = 14, limit: float = 3.0) -> DataFrame:
    """Hours whose motion activity departs from the same hour on the unit's previous 14 observed days."""
    return activity.routine_deviation(hourly_activity(spark, root), "activity", days=days, limit=limit)


ROUTINE_DEVIATION_SQL = f"""
WITH h AS ({HOURLY_ACTIVITY_SQL}),
w AS (SELECT unit_id, date, hour, activity,
        CAST(count(activity) OVER r AS INTEGER) AS ref_rows, avg(activity) OVER r AS ref_mean, stddev_samp(activity) OVER r AS ref_sd
      FROM h WINDOW r AS (PARTITION BY unit_id, hour ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
SELECT *, z, coalesce(abs(z) > 3.0, false) AS flagged FROM (
  SELECT *, CASE WHEN ref_rows >= 2 AND ref_sd > 0 THEN (activity - ref_mean) / ref_sd END AS z FROM w)
"""


def profile_presence(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """The motion-profiling job: one quality and coverage line per unit.

    With ``output_dir`` the detailed tables are written alongside: the
    padded table, daily presence, hourly activity, room correlations and
    missing days.
    """
    f = frames(spark, root)
    per_unit = f.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("frames"),
        *[F.count_if(F.col(r).isNull()).alias(f"null_{r}") for r in ROOMS],
        F.count_if(flag_sum(ROOMS) > 1).alias("multi_zone_frames"),
    )
    cov = time_coverage(f.select("unit_id", "ts"))
    out = cov.join(per_unit, "unit_id").select(
        "unit_id", "frames", "first_day", "last_day", "days_observed", "days_missing", *[f"null_{r}" for r in ROOMS], "multi_zone_frames"
    )
    if output_dir is not None:
        base = output_dir.rstrip("/")
        pad_presence_midnight(spark, root, f"{base}/padded")
        daily_presence(spark, root, f"{base}/daily_presence")
        hourly_activity(spark, root, f"{base}/hourly_activity")
        presence_correlation(spark, root, f"{base}/presence_correlation")
        presence_missing_days(spark, root).write.mode("overwrite").parquet(f"{base}/missing_days")
        out.write.mode("overwrite").parquet(f"{base}/summary")
    return out


PROFILE_PRESENCE_SQL = f"""
WITH f AS ({DISTINCT_FRAMES_SQL})
SELECT unit_id, count(*) AS frames, min({UTC_DAY}) AS first_day, max({UTC_DAY}) AS last_day,
       count(DISTINCT {UTC_DAY}) AS days_observed,
       CAST(date_diff('day', min({UTC_DAY}), max({UTC_DAY})) + 1 - count(DISTINCT {UTC_DAY}) AS BIGINT) AS days_missing,
       {", ".join(f"count(*) FILTER (WHERE {r} IS NULL) AS null_{r}" for r in ROOMS)},
       count(*) FILTER (WHERE {" + ".join(f"coalesce({r}, 0)" for r in ROOMS)} > 1) AS multi_zone_frames
FROM f GROUP BY unit_id
"""
