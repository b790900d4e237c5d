"""Reports that combine gas events, motion frames and the registries.

Raw rows are pre-aggregated to (unit, day) or (unit, hour) before any join
with another source or a dimension, so joins run on small keyed tables and a
unit holding a large share of the rows never lands in one join task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homesignal.functions.calendar import seconds_between, utc_date, utc_hour
from homesignal.functions.values import flag_sum
from homesignal.operators.asof import latest_before
from homesignal.operators.coverage import gaps
from homesignal.operators.deliveries import latest_delivery
from homesignal.operators.hotelling import INLIER_LIMIT, OUTLIER_LIMIT
from homesignal.plans import events
from homesignal.plans.presence import DISTINCT_FRAMES_SQL, UTC_DAY, frames
from homesignal.plans.workspace import materialize, scratch_path
from homesignal.sources import tables
from homesignal.sources.schemas import ROOMS


def absence_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Frames and active frames inside each declared empty period (null for invalid periods)."""
    absences = tables.unit_absences(spark, root)
    valid = F.col("ends_at").isNotNull() & (F.col("ends_at") > F.col("starts_at"))
    days = absences.where(valid).select(
        "absence_id", "unit_id", "starts_at", "ends_at", F.explode(F.sequence(utc_date("starts_at"), utc_date("ends_at"))).alias("day")
    )
    f = frames(spark, root).select("unit_id", "ts", flag_sum(ROOMS).alias("activity")).withColumn("day", utc_date("ts"))
    inside = days.alias("a").join(
        f.alias("f"),
        (F.col("a.unit_id") == F.col("f.unit_id"))
        & (F.col("a.day") == F.col("f.day"))
        & (F.col("f.ts") >= F.col("a.starts_at"))
        & (F.col("f.ts") < F.col("a.ends_at")),
    )
    counts = inside.groupBy("a.absence_id").agg(
        F.count(F.lit(1)).alias("n_frames"), F.count_if(F.col("f.activity") > 0).alias("n_active")
    )
    return absences.select("absence_id", "unit_id", valid.alias("valid")).join(counts, "absence_id", "left").select(
        "absence_id",
        "unit_id",
        F.coalesce("valid", F.lit(False)).alias("valid"),
        F.when(F.col("valid"), F.coalesce("n_frames", F.lit(0))).alias("n_frames"),
        F.when(F.col("valid"), F.coalesce("n_active", F.lit(0))).alias("n_active"),
    )


ABSENCE_CONSISTENCY_SQL = f"""
WITH f AS ({DISTINCT_FRAMES_SQL})
SELECT a.absence_id, a.unit_id, coalesce(a.ends_at IS NOT NULL AND a.ends_at > a.starts_at, false) AS valid,
  CASE WHEN a.ends_at > a.starts_at THEN (SELECT count(*) FROM f WHERE f.unit_id = a.unit_id AND f.ts >= a.starts_at AND f.ts < a.ends_at) END AS n_frames,
  CASE WHEN a.ends_at > a.starts_at THEN (SELECT count(*) FROM f WHERE f.unit_id = a.unit_id AND f.ts >= a.starts_at AND f.ts < a.ends_at
       AND {" + ".join(f"coalesce({r}, 0)" for r in ROOMS)} > 0) END AS n_active
FROM unit_absences a
"""


def site_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per residence and UTC day: units reporting, frames and active frames."""
    per_unit_day = (
        frames(spark, root)
        .groupBy("unit_id", utc_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("frames"), F.count_if(flag_sum(ROOMS) > 0).alias("active_frames"))
    )
    unit_sites = tables.units(spark, root).select("unit_id", "site_id")
    site_names = tables.sites(spark, root).select("site_id", "site_name")
    return (
        per_unit_day.join(unit_sites, "unit_id")
        .join(site_names, "site_id")
        .groupBy("site_id", "site_name", "day")
        .agg(
            F.count(F.lit(1)).alias("units_reporting"),
            F.sum("frames").cast("long").alias("frames"),
            F.sum("active_frames").cast("long").alias("active_frames"),
        )
    )


SITE_DAILY_ACTIVITY_SQL = f"""
WITH f AS ({DISTINCT_FRAMES_SQL})
SELECT s.site_id, s.site_name, {UTC_DAY.replace("ts", "f.ts")} AS day, count(DISTINCT f.unit_id) AS units_reporting, count(*) AS frames,
       count(*) FILTER (WHERE {" + ".join(f"coalesce(f.{r}, 0)" for r in ROOMS)} > 0) AS active_frames
FROM f JOIN units u ON u.unit_id = f.unit_id JOIN sites s ON s.site_id = u.site_id
GROUP BY 1, 2, 3
"""


def motion_hours(spark: SparkSession, root: str) -> DataFrame:
    """Distinct frames per unit, UTC date and hour with their summed flags (null as 0)."""
    return (
        frames(spark, root)
        .groupBy("unit_id", utc_date("ts").alias("date"), utc_hour("ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("frames"), F.sum(flag_sum(ROOMS)).cast("long").alias("activity"))
    )


def compare_with_motion(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Gas events against motion on hours both cover: confusion counts, precision, recall, correlation."""
    gas = events.hourly_events(spark, root, model_path)
    both = gas.join(motion_hours(spark, root), ["unit_id", "date", "hour"])
    g = F.col("n_events") > 0
    m = F.col("activity") > 0
    out = both.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(g & m).alias("tp"),
        F.count_if(g & ~m).alias("fp"),
        F.count_if(~g & m).alias("fn"),
        F.count_if(~g & ~m).alias("tn"),
        F.covar_samp("n_events", "activity").alias("_c"),
        F.stddev_samp("n_events").alias("_sg"),
        F.stddev_samp("activity").alias("_sm"),
    )
    return out.select(
        "unit_id",
        "hours",
        "tp",
        "fp",
        "fn",
        "tn",
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"),
        F.when((F.col("_sg") > 0) & (F.col("_sm") > 0), F.col("_c") / (F.col("_sg") * F.col("_sm"))).alias("r"),
    )


def event_room_attribution(spark: SparkSession, root: str, model_path: str | None = None, reach_s: int = 600) -> DataFrame:
    """Attribute each detected event to the rooms active in the latest frame at most 10 minutes before it.

    Frames of one instant count together.  An event without an active room
    in reach counts once for "none".
    """
    ev = events.detect_events(spark, root, model_path).where(F.col("event") == 1).select("unit_id", "ts")
    instants = frames(spark, root).groupBy("unit_id", "ts").agg(*[F.max(F.coalesce(F.col(r).isin(1, 2), F.lit(False))).alias(r) for r in ROOMS])
    active = F.array_compact(F.array(*[F.when(F.col(f"latest.{r}"), F.lit(r)) for r in ROOMS]))
    rooms = F.when(F.size(active) > 0, active).otherwise(F.array(F.lit("none")))
    return (
        latest_before(ev, instants, reach_s)
        .select("unit_id", F.explode(rooms).alias("room"))
        .groupBy("unit_id", "room")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )


def benchmark_scores_with_motion(spark: SparkSession, root: str, model_path: str | None = None, reach_s: int = 600) -> DataFrame:
    """How well gas scores tell activity from stillness, per home, with motion as the truth.

    A scored reading is active when the latest motion frames at most
    ``reach_s`` seconds before it saw somebody; readings without such frames
    are left out.  ``auc`` is the chance that an active reading scores above an
    inactive one (ties count half); the rates compare both event rules.

    Ranking a home's scores needs them in order.  They are cut into narrow score
    ranges first: pairs within a range are counted there, pairs across ranges
    from the ranges' totals, so no task sorts a whole home.
    """
    scored = events.detect_events(spark, root, model_path).where(F.col("t2").isNotNull()).select("unit_id", "ts", "t2")
    instants = frames(spark, root).groupBy("unit_id", "ts").agg(F.max(flag_sum(ROOMS) > 0).alias("active"))
    known = latest_before(scored, instants, reach_s).where(F.col("latest").isNotNull())

    # Ranges follow the logarithm of the score; a score of 0 comes before all others.
    score_range = F.when(F.col("t2") > 0, F.floor(F.ln("t2") * 256)).otherwise(F.lit(-(2**62)))
    scores = known.groupBy("unit_id", score_range.alias("range"), "t2").agg(
        F.count_if("latest.active").alias("a"), F.count_if(~F.col("latest.active")).alias("i")
    )
    lower = Window.partitionBy("unit_id", "range").orderBy("t2").rowsBetween(Window.unboundedPreceding, -1)
    inlier, outlier = F.col("t2") < INLIER_LIMIT, F.col("t2") > OUTLIER_LIMIT
    ranges = (
        scores.withColumn("wins", F.col("a") * (F.coalesce(F.sum("i").over(lower), F.lit(0)) + F.col("i") / 2))
        .groupBy("unit_id", "range")
        .agg(
            F.sum("wins").alias("wins"),
            *[F.sum(c).alias(c) for c in "ai"],
            *[F.sum(F.when(inlier, F.col(c)).otherwise(0)).alias(f"in_{c}") for c in "ai"],
            *[F.sum(F.when(outlier, F.col(c)).otherwise(0)).alias(f"out_{c}") for c in "ai"],
        )
    )
    before = Window.partitionBy("unit_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        ranges.withColumn("wins", F.col("wins") + F.col("a").cast("double") * F.coalesce(F.sum("i").over(before), F.lit(0)))
        .groupBy("unit_id")
        .agg(*[F.sum(c).alias(c) for c in ["wins", "a", "i", "in_a", "in_i", "out_a", "out_i"]])
    )

    def share(part: str, whole) -> Column:
        return F.when(whole > 0, F.col(part) / whole)

    return totals.select(
        "unit_id",
        F.col("a").alias("active"),
        F.col("i").alias("inactive"),
        share("wins", F.col("a").cast("double") * F.col("i")).alias("auc"),
        share("in_a", F.col("a")).alias("inlier_tpr"),
        share("in_i", F.col("i")).alias("inlier_fpr"),
        share("out_a", F.col("a")).alias("outlier_tpr"),
        share("out_i", F.col("i")).alias("outlier_fpr"),
    )


def inactivity_alerts(spark: SparkSession, root: str, min_hours: float = 12.0) -> DataFrame:
    """Stretches without motion longer than ``min_hours``, and how much of each no declared absence covers.

    A stretch lies between two active frames, or reaches to the home's first or
    last frame.  ``frames`` counts the frames inside it; 0 means that the
    sensors were silent.  ``alert`` marks stretches whose undeclared time alone
    exceeds the limit.
    """
    limit_s = min_hours * 3600
    instants = materialize(
        frames(spark, root)
        .groupBy("unit_id", "ts")
        .agg(F.count(F.lit(1)).alias("n"), F.max(flag_sum(ROOMS) > 0).alias("active")),
        "motion-instants",
    )
    ends = instants.groupBy("unit_id").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    points = instants.where("active").select("unit_id", "ts").unionByName(
        ends.select("unit_id", F.explode(F.array("first", "last")).alias("ts"))
    )
    quiet = gaps(points, min_seconds=limit_s).withColumnsRenamed({"gap_start": "quiet_from", "gap_end": "quiet_to", "gap_s": "quiet_s"})

    days = quiet.withColumn("day", F.explode(F.sequence(utc_date("quiet_from"), utc_date("quiet_to"))))
    inside = (
        days.join(instants.withColumn("day", utc_date("ts")), ["unit_id", "day"])
        .where((F.col("ts") > F.col("quiet_from")) & (F.col("ts") < F.col("quiet_to")))
        .groupBy("unit_id", "quiet_from")
        .agg(F.sum("n").alias("frames"))
    )
    overlap = seconds_between(F.least("quiet_to", "ends_at"), F.greatest("quiet_from", "starts_at"))
    declared = (
        quiet.join(declared_absences(spark, root), "unit_id")
        .where((F.col("starts_at") < F.col("quiet_to")) & (F.col("ends_at") > F.col("quiet_from")))
        .groupBy("unit_id", "quiet_from")
        .agg(F.sum(overlap).alias("declared_s"))
    )
    undeclared = F.col("quiet_s") - F.coalesce("declared_s", F.lit(0.0))
    return (
        quiet.join(inside, ["unit_id", "quiet_from"], "left")
        .join(declared, ["unit_id", "quiet_from"], "left")
        .select(
            "unit_id",
            "quiet_from",
            "quiet_to",
            "quiet_s",
            F.coalesce("frames", F.lit(0)).alias("frames"),
            undeclared.alias("undeclared_s"),
            (undeclared > limit_s).alias("alert"),
        )
    )


def declared_absences(spark: SparkSession, root: str) -> DataFrame:
    """Each home's declared empty time as periods that do not overlap (unit_id, starts_at, ends_at)."""
    valid = tables.unit_absences(spark, root).where(F.col("ends_at") > F.col("starts_at"))
    by_start = Window.partitionBy("unit_id").orderBy("starts_at", "ends_at")
    covered = F.max("ends_at").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return (
        valid.select("unit_id", "starts_at", "ends_at", F.coalesce(F.col("starts_at") > covered, F.lit(True)).alias("opens"))
        .withColumn("period", F.count_if("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("unit_id", "period")
        .agg(F.min("starts_at").alias("starts_at"), F.max("ends_at").alias("ends_at"))
        .drop("period")
    )


def split_baseline_from_monitored(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Split readings into days on which nobody was home and all others; one row per home and date.

    A date is baseline when the home's motion sensors reported and none saw
    anybody.  Every reading is written once, below ``part=baseline`` (to train
    models on) or ``part=monitored`` (to score) of ``output_path``; without a
    path the tables go to the scratch folder.
    """
    path = output_path or scratch_path(spark, "baseline-split")
    motion = materialize(
        frames(spark, root)
        .groupBy("unit_id", utc_date("ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("frames"), F.count_if(flag_sum(ROOMS) > 0).alias("active_frames")),
        "motion-days",
    )
    readings = latest_delivery(tables.gas_readings(spark, root)).withColumn("date", utc_date("ts"))
    empty = motion.where(F.col("active_frames") == 0).select("unit_id", "date", F.lit("baseline").alias("part"))
    parted = readings.join(empty, ["unit_id", "date"], "left").withColumn("part", F.coalesce("part", F.lit("monitored")))
    parted.write.mode("errorifexists").partitionBy("part").parquet(path)
    written = spark.read.schema(parted.schema).parquet(path)
    return (
        written.groupBy("unit_id", "date", "part")
        .agg(F.count(F.lit(1)).alias("n_readings"))
        .join(motion, ["unit_id", "date"], "left")
        .select(
            "unit_id",
            "date",
            "n_readings",
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ["frames", "active_frames"]],
            "part",
        )
    )


def unit_daily_report(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """One line per registered unit and UTC day: gas rows, events, frames, active frames and hours."""
    gas = (
        events.detect_events(spark, root, model_path)
        .groupBy("unit_id", utc_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("gas_rows"), F.count_if(F.col("event") == 1).alias("events"))
    )
    active = flag_sum(ROOMS) > 0
    motion = (
        frames(spark, root)
        .groupBy("unit_id", utc_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("frames"),
            F.count_if(active).alias("active_frames"),
            F.count_distinct(F.when(active, utc_hour("ts"))).alias("active_hours"),
        )
    )
    registered = tables.units(spark, root).select("unit_id", "unit_code")
    both = gas.join(motion, ["unit_id", "day"], "full").join(registered, "unit_id")
    return both.select(
        "unit_id",
        "day",
        "unit_code",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["gas_rows", "events", "frames", "active_frames", "active_hours"]],
    )
