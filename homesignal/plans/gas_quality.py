"""Data-quality and coverage reports on delivered gas readings.

Each job reads the gas table (and dimensions where needed) from a folder and
returns a DataFrame.  SQL constants beside a job state the same result in
plain SQL over tables registered under their names; the test suite runs them
with DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homesignal.functions.calendar import instant, seconds_between, utc_date
from homesignal.functions.values import any_null
from homesignal.operators.coverage import gaps, missing_days, time_coverage
from homesignal.operators.deliveries import clean_readings, earliest_delivery, latest_delivery
from homesignal.operators.ordering import first_n
from homesignal.operators.profiles import approx_quantiles, binned_pair_histograms, null_profile, pairwise_correlation
from homesignal.plans.settings import CAMPAIGN, Periods
from homesignal.plans.workspace import scratch_path
from homesignal.sources import tables
from homesignal.sources.schemas import GAS_CHANNELS

CH = GAS_CHANNELS
UTC_DAY = "CAST(ts AT TIME ZONE 'UTC' AS DATE)"

# Latest delivery per reading with NaN read as null, as a SQL building block.
CLEAN_READINGS_SQL = f"""
SELECT reading_id, unit_id, ts, {", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in CH)},
       received_at, board_status
FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC) AS rn FROM gas_readings)
WHERE rn = 1
"""


def gas_time_coverage(spark: SparkSession, root: str) -> DataFrame:
    """First and last UTC day, observed days and days without readings, per unit."""
    return time_coverage(tables.gas_readings(spark, root).select("unit_id", "ts"))


GAS_TIME_COVERAGE_SQL = f"""
SELECT unit_id, min(d) AS first_day, max(d) AS last_day, count(DISTINCT d) AS days_observed,
       CAST(date_diff('day', min(d), max(d)) + 1 - count(DISTINCT d) AS BIGINT) AS days_missing
FROM (SELECT unit_id, {UTC_DAY} AS d FROM gas_readings) GROUP BY unit_id
"""


def gas_missing_days(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days between a unit's first and last reading day without any reading."""
    return missing_days(tables.gas_readings(spark, root).select("unit_id", "ts"))


GAS_MISSING_DAYS_SQL = f"""
WITH d AS (SELECT DISTINCT unit_id, {UTC_DAY} AS day FROM gas_readings),
cal AS (SELECT unit_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d GROUP BY unit_id)
SELECT unit_id, day FROM cal EXCEPT SELECT unit_id, day FROM d
"""


def gas_readings_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct readings per unit and UTC day; repeated deliveries count once."""
    g = tables.gas_readings(spark, root)
    per_reading = g.select("unit_id", utc_date("ts").alias("day"), "reading_id").distinct()
    return per_reading.groupBy("unit_id", "day").agg(F.count(F.lit(1)).alias("n_readings"))


GAS_READINGS_PER_DAY_SQL = f"""
SELECT unit_id, {UTC_DAY} AS day, count(DISTINCT reading_id) AS n_readings FROM gas_readings GROUP BY 1, 2
"""


def duplicate_readings_report(spark: SparkSession, root: str) -> DataFrame:
    """Per unit: rows, readings, readings delivered more than once, and those whose channels changed.

    Versions are counted by grouping on the channel values, where Spark treats
    null as equal to null and NaN as equal to NaN.
    """
    g = tables.gas_readings(spark, root)
    versions = g.groupBy("unit_id", "reading_id", *CH).agg(F.count(F.lit(1)).alias("rows"))
    per_reading = versions.groupBy("unit_id", "reading_id").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_reading.groupBy("unit_id").agg(
        F.sum("rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("rows") > 1).alias("n_redelivered"),
        F.count_if(F.col("versions") > 1).alias("n_changed"),
    )


DUPLICATE_READINGS_REPORT_SQL = f"""
WITH v AS (SELECT unit_id, reading_id, count(*) AS rows FROM gas_readings GROUP BY unit_id, reading_id, {", ".join(CH)}),
r AS (SELECT unit_id, reading_id, sum(rows) AS rows, count(*) AS versions FROM v GROUP BY 1, 2)
SELECT unit_id, CAST(sum(rows) AS BIGINT) AS n_rows, count(*) AS n_readings,
       count(*) FILTER (WHERE rows > 1) AS n_redelivered, count(*) FILTER (WHERE versions > 1) AS n_changed
FROM r GROUP BY unit_id
"""


def _first_deliveries(spark: SparkSession, root: str) -> DataFrame:
    g = tables.gas_readings(spark, root).select("reading_id", "unit_id", "ts", "received_at")
    return earliest_delivery(g).withColumn("delay_s", seconds_between("received_at", "ts"))


def late_arrival_profile(spark: SparkSession, root: str, late_after_s: float = 3600.0) -> DataFrame:
    """Per unit and UTC day of the reading: readings, late readings and the largest delay."""
    first = _first_deliveries(spark, root)
    return first.groupBy("unit_id", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("delay_s") > late_after_s).alias("n_late"),
        F.max("delay_s").alias("max_delay_s"),
    )


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at) AS rn FROM gas_readings) WHERE rn = 1)
SELECT unit_id, {UTC_DAY} AS day, count(*) AS n_readings,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 3600) AS n_late,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_s
FROM f GROUP BY 1, 2
"""


def approx_lateness_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 99th percentile of first-delivery delay per unit."""
    first = _first_deliveries(spark, root)
    return approx_quantiles(first, ["delay_s"], [0.5, 0.99], ["p50_delay_s", "p99_delay_s"], by=["unit_id"]).drop("channel")


def timestamp_ties_report(spark: SparkSession, root: str) -> DataFrame:
    """Instants at which a unit has two or more distinct readings."""
    g = tables.gas_readings(spark, root).select("unit_id", "ts", "reading_id")
    return (
        g.groupBy("unit_id", "ts")
        .agg(F.array_sort(F.collect_set("reading_id")).alias("reading_ids"))
        .withColumn("n_readings", F.size("reading_ids").cast("long"))
        .where(F.col("n_readings") >= 2)
        .select("unit_id", "ts", "n_readings", "reading_ids")
    )


TIMESTAMP_TIES_REPORT_SQL = """
SELECT unit_id, ts, count(DISTINCT reading_id) AS n_readings, list_sort(list(DISTINCT reading_id)) AS reading_ids
FROM gas_readings GROUP BY unit_id, ts HAVING count(DISTINCT reading_id) >= 2
"""


def sampling_gaps(spark: SparkSession, root: str, min_seconds: float = 1800.0) -> DataFrame:
    """Silences: consecutive distinct reading instants of a unit more than 30 minutes apart."""
    return gaps(tables.gas_readings(spark, root).select("unit_id", "ts"), min_seconds=min_seconds).select(
        "unit_id", "gap_start", "gap_end", "gap_s"
    )


SAMPLING_GAPS_SQL = """
SELECT unit_id, gap_start, gap_end, gap_s FROM (
  SELECT unit_id, lag(ts) OVER (PARTITION BY unit_id ORDER BY ts) AS gap_start, ts AS gap_end,
         (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY unit_id ORDER BY ts))) / 1e6 AS gap_s
  FROM (SELECT DISTINCT unit_id, ts FROM gas_readings))
WHERE gap_s > 1800
"""


def _catalog_bounds(spark: SparkSession, root: str) -> dict[str, tuple[float, float]]:
    """Valid range per channel from the channel catalogue (a fixed dimension of a few rows)."""
    rows = tables.channel_catalog(spark, root).collect()
    return {r["channel"]: (r["valid_min"], r["valid_max"]) for r in rows}


def channel_range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per unit, UTC day and channel: values below and above the catalogue's valid range."""
    bounds = _catalog_bounds(spark, root)
    chans = [c for c in CH if c in bounds]
    r = clean_readings(tables.gas_readings(spark, root), columns=["unit_id", "ts", *chans])
    aggs = []
    for i, c in enumerate(chans):
        lo, hi = bounds[c]
        aggs += [F.count_if(F.col(c) < lo).alias(f"b{i}"), F.count_if(F.col(c) > hi).alias(f"a{i}")]
    wide = r.groupBy("unit_id", utc_date("ts").alias("day")).agg(*aggs)
    body = ", ".join(f"'{c}', b{i}, a{i}" for i, c in enumerate(chans))
    return wide.selectExpr("unit_id", "day", f"stack({len(chans)}, {body}) as (channel, n_below, n_above)").where(
        (F.col("n_below") > 0) | (F.col("n_above") > 0)
    )


CHANNEL_RANGE_VIOLATIONS_SQL = f"""
WITH r AS ({CLEAN_READINGS_SQL}),
l AS ({" UNION ALL ".join(f"SELECT unit_id, {UTC_DAY} AS day, '{c}' AS channel, {c} AS v FROM r" for c in CH)})
SELECT unit_id, day, l.channel, count(*) FILTER (WHERE v < valid_min) AS n_below, count(*) FILTER (WHERE v > valid_max) AS n_above
FROM l JOIN channel_catalog c ON c.channel = l.channel
GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE v < valid_min OR v > valid_max) > 0
"""


def unit_registry_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Registered units without readings and readings from unregistered units."""
    stats = (
        tables.gas_readings(spark, root)
        .groupBy("unit_id")
        .agg(F.count_distinct("reading_id").alias("n_readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    reg = tables.units(spark, root).select("unit_id", "unit_code", "site_id", F.lit(True).alias("registered"))
    return stats.join(reg, "unit_id", "full").select(
        "unit_id",
        F.coalesce("registered", F.lit(False)).alias("registered"),
        "unit_code",
        "site_id",
        F.coalesce("n_readings", F.lit(0)).alias("n_readings"),
        "first_ts",
        "last_ts",
    )


UNIT_REGISTRY_COVERAGE_SQL = """
WITH s AS (SELECT unit_id, count(DISTINCT reading_id) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts FROM gas_readings GROUP BY 1)
SELECT coalesce(u.unit_id, s.unit_id) AS unit_id, u.unit_id IS NOT NULL AS registered, u.unit_code, u.site_id,
       coalesce(s.n_readings, 0) AS n_readings, s.first_ts, s.last_ts
FROM units u FULL OUTER JOIN s ON u.unit_id = s.unit_id
"""


def gas_table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns, distinct readings and distinct units of the delivered table."""
    g = tables.gas_readings(spark, root)
    return g.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(g.columns)).cast("int").alias("n_columns"),
        F.count_distinct("reading_id").alias("n_readings"),
        F.count_distinct("unit_id").alias("n_units"),
    )


GAS_TABLE_SHAPE_SQL = """
SELECT count(*) AS n_rows, CAST(14 AS INTEGER) AS n_columns, count(DISTINCT reading_id) AS n_readings, count(DISTINCT unit_id) AS n_units
FROM gas_readings
"""


def gas_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values (null, or NaN for doubles) in every column but reading_id."""
    g = tables.gas_readings(spark, root)
    return null_profile(g, [c for c in g.columns if c != "reading_id"])


GAS_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL{f' OR isnan({c})' if c in CH else ''}) AS n_missing FROM gas_readings"
    for c in ["unit_id", "ts", *CH, "received_at", "board_status"]
)


def channel_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per unit, UTC day and channel: count, missing, min, max, mean and sample deviation."""
    r = clean_readings(tables.gas_readings(spark, root), columns=["unit_id", "ts", *CH])
    aggs = []
    for i, c in enumerate(CH):
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.count_if(F.col(c).isNull()).alias(f"m{i}"),
            F.min(c).alias(f"lo{i}"),
            F.max(c).alias(f"hi{i}"),
            F.avg(c).alias(f"mu{i}"),
            F.stddev_samp(c).alias(f"sd{i}"),
        ]
    wide = r.groupBy("unit_id", utc_date("ts").alias("date")).agg(*aggs)
    body = ", ".join(f"'{c}', n{i}, m{i}, lo{i}, hi{i}, mu{i}, sd{i}" for i, c in enumerate(CH))
    return wide.selectExpr("unit_id", "date", f"stack({len(CH)}, {body}) as (channel, n, n_missing, min, max, mean, stddev)")


CHANNEL_DAILY_STATS_SQL = f"""
WITH r AS ({CLEAN_READINGS_SQL}),
l AS ({" UNION ALL ".join(f"SELECT unit_id, {UTC_DAY} AS date, '{c}' AS channel, {c} AS v FROM r" for c in CH)})
SELECT unit_id, date, channel, count(v) AS n, count(*) FILTER (WHERE v IS NULL) AS n_missing,
       min(v) AS min, max(v) AS max, avg(v) AS mean, stddev_samp(v) AS stddev
FROM l GROUP BY 1, 2, 3
"""


def earliest_readings_per_unit(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` readings of each unit in time order, channels as delivered."""
    r = latest_delivery(tables.gas_readings(spark, root).select("reading_id", "unit_id", "ts", *CH, "received_at"))
    top = first_n(r, n, ["unit_id"], ["ts", "reading_id"])
    return top.select("unit_id", F.col("pos").cast("int").alias("pos"), "reading_id", "ts", *CH)


def gas_channel_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every channel pair per unit, over readings where both are present."""
    r = clean_readings(tables.gas_readings(spark, root), columns=["unit_id", *CH])
    return pairwise_correlation(r, CH, by=["unit_id"])


def gas_pair_histograms(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Binned single-channel and pairwise distributions of the channels (10 equal-width bins)."""
    r = clean_readings(tables.gas_readings(spark, root), columns=CH)
    return binned_pair_histograms(r, CH, bins)


def approx_channel_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of every channel per unit."""
    r = clean_readings(tables.gas_readings(spark, root), columns=["unit_id", *CH])
    return approx_quantiles(r, CH, [0.05, 0.5, 0.95], ["p05", "p50", "p95"], by=["unit_id"])


def validate_gas_readings(
    spark: SparkSession, root: str, periods: Periods = CAMPAIGN, quarantine_path: str | None = None
) -> DataFrame:
    """Readings failing basic checks, with the sorted list of reasons.

    Reasons: ``null_channel``, ``out_of_range`` (catalogue bounds),
    ``clock`` (outside the campaign) and ``unknown_unit`` (not registered).
    The registry keys are broadcast only after a size check.
    """
    bounds = _catalog_bounds(spark, root)
    r = clean_readings(tables.gas_readings(spark, root), columns=["reading_id", "unit_id", "ts", *CH])
    known = tables.units(spark, root).select("unit_id").distinct().withColumn("_known", F.lit(True))
    out_of_range = F.lit(False)
    for c, (lo, hi) in bounds.items():
        if c in CH:
            out_of_range = out_of_range | F.coalesce((F.col(c) < lo) | (F.col(c) > hi), F.lit(False))
    clock = (F.col("ts") < instant(periods.clock_start)) | (F.col("ts") >= instant(periods.clock_end))
    reasons = F.array_sort(
        F.array_compact(
            F.array(
                F.when(any_null(CH), F.lit("null_channel")),
                F.when(out_of_range, F.lit("out_of_range")),
                F.when(clock, F.lit("clock")),
                F.when(F.col("_known").isNull(), F.lit("unknown_unit")),
            )
        )
    )
    result = (
        r.join(known, "unit_id", "left")
        .select("reading_id", "unit_id", "ts", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )
    if quarantine_path is not None:
        result.write.mode("overwrite").parquet(quarantine_path)
    return result


VALIDATE_GAS_READINGS_SQL = f"""
WITH r AS ({CLEAN_READINGS_SQL}),
f AS (
  SELECT reading_id, unit_id, ts,
    list_sort(list_filter([
      CASE WHEN {" OR ".join(f"{c} IS NULL" for c in CH)} THEN 'null_channel' END,
      CASE WHEN EXISTS (SELECT 1 FROM channel_catalog k WHERE
        {" OR ".join(f"(k.channel = '{c}' AND (r.{c} < k.valid_min OR r.{c} > k.valid_max))" for c in CH)}) THEN 'out_of_range' END,
      CASE WHEN ts < TIMESTAMPTZ '2026-01-05 00:00:00+00' OR ts >= TIMESTAMPTZ '2026-02-19 00:00:00+00' THEN 'clock' END,
      CASE WHEN unit_id NOT IN (SELECT unit_id FROM units) THEN 'unknown_unit' END
    ], lambda x: x IS NOT NULL)) AS reasons
  FROM r)
SELECT * FROM f WHERE len(reasons) > 0
"""


#: Size of a channel's daily profile: ranks read from merged ones are off by about half a percent.
PROFILE_SIZE = 1000


def channel_profile_trend(spark: SparkSession, root: str, days: int = 7, profiles_path: str | None = None) -> DataFrame:
    """Approximate percentiles of each home's channels over the last ``days`` dates, for every date with a reading.

    Each day's values are summarised in a quantile sketch.  The sketches are kept at
    ``profiles_path`` and merge, so percentiles of any later period need no readings.
    """
    path = profiles_path or scratch_path(spark, "channel-profiles")
    clean = clean_readings(tables.gas_readings(spark, root), columns=["reading_id", "unit_id", "ts", *CH])
    daily = clean.groupBy("unit_id", utc_date("ts").alias("date")).agg(
        *[F.struct(F.count(c).alias("n"), F.kll_sketch_agg_double(c, PROFILE_SIZE).alias("profile")).alias(c) for c in CH]
    )
    profiles = daily.unpivot(["unit_id", "date"], CH, "channel", "day").select("unit_id", "date", "channel", "day.*")
    profiles.write.mode("errorifexists").parquet(path)
    stored = spark.read.schema(profiles.schema).parquet(path)

    recent = Window.partitionBy("unit_id", "channel").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    merged = stored.select(
        "unit_id", "date", "channel", F.sum("n").over(recent).alias("n"), F.kll_merge_agg_double("profile").over(recent).alias("profile")
    )
    shares = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    value = lambda share: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("profile", F.lit(share)))
    return merged.select("unit_id", "date", "channel", "n", *[value(share).alias(name) for name, share in shares.items()])
