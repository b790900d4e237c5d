"""How residents spend their days: episodes of activity, ways between rooms, daily curves, response of the gas score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homesignal.functions.calendar import MICROS_PER_SECOND, seconds_between, utc_date, utc_hour
from homesignal.functions.values import flag_sum
from homesignal.operators.activity import HOUR_COLUMNS, HOURS
from homesignal.operators.episodes import join_episodes
from homesignal.operators.shapes import match_shapes
from homesignal.plans import events
from homesignal.plans.presence import frames
from homesignal.plans.workspace import materialize, scratch_path
from homesignal.sources.schemas import ROOMS

SILENCE_S = 1800
MIN_BINS = 30


def activity_episodes(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Stretches of detected events: consecutive readings of a home, none over half an hour after the one before."""
    found = join_episodes(events.detect_events(spark, root, model_path), "event", SILENCE_S)
    return found.select(
        "unit_id",
        F.col("first_id").alias("first_reading_id"),
        "started_at",
        "ended_at",
        seconds_between("ended_at", "started_at").alias("duration_s"),
        "n_readings",
    )


def _seen(room: str) -> Column:
    """Whether a frame saw somebody in the room; no for a missing flag."""
    return F.coalesce(F.col(room) != 0, F.lit(False))


def room_moves(spark: SparkSession, root: str) -> DataFrame:
    """Moves from one place to another per home and UTC date, with their number.

    A home's place is the one room that sees somebody, or ``none``; instants at which
    several rooms do are left out.
    """
    instants = frames(spark, root).groupBy("unit_id", "ts").agg(*[F.max(_seen(r)).alias(r) for r in ROOMS])
    active = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in ROOMS]))
    places = instants.select("unit_id", "ts", utc_date("ts").alias("date"), active.alias("rooms")).where(F.size("rooms") <= 1)
    places = places.withColumn("to", F.coalesce(F.get("rooms", F.lit(0)), F.lit("none")))
    before = F.lag("to").over(Window.partitionBy("unit_id", "date").orderBy("ts"))
    return places.withColumn("from", before).where(F.col("from") != F.col("to")).groupBy("unit_id", "date", "from", "to").agg(F.count("*").alias("n"))


def unusual_room_paths(spark: SparkSession, root: str, moves_path: str | None = None) -> DataFrame:
    """How unusual each day's ways between rooms were for the home.

    Each move's probability is its share of all the home's moves out of the same
    place; ``surprise`` averages their negative logarithms.  With ``moves_path`` the
    table of moves with their probabilities is written there.
    """
    daily = materialize(room_moves(spark, root), "room-moves")
    moves = daily.groupBy("unit_id", "from", "to").agg(F.sum("n").alias("n"))
    moves = moves.withColumn("p", F.col("n") / F.sum("n").over(Window.partitionBy("unit_id", "from")))
    if moves_path is not None:
        moves.write.mode("errorifexists").parquet(moves_path)
    known = daily.join(moves.drop("n"), ["unit_id", "from", "to"])
    return known.groupBy("unit_id", "date").agg(
        F.sum("n").alias("moves"),
        F.greatest(F.sum(-F.ln("p") * F.col("n")) / F.sum("n"), F.lit(0.0)).alias("surprise"),
        F.min("p").alias("rarest_p"),
    )


def response_delay(scored: DataFrame, motion: DataFrame, bin_minutes: int = 10, max_lag: int = 12) -> DataFrame:
    """How long after motion in a room the gas score responds best, per home and room.

    Both series are averaged over bins of time; of all lags up to ``max_lag`` bins
    either way, the one with the highest correlation over at least 30 common bins
    counts.  Rooms that are always alike have none.  Lags are tried on the bins, so
    the copies they need don't grow with the readings in a bin.
    """
    bin_of = F.floor(F.unix_micros("ts") / (bin_minutes * 60 * MICROS_PER_SECOND))
    gas = scored.where("t2 is not null").groupBy("unit_id", bin_of.alias("gas_bin")).agg(F.avg("t2").alias("gas"))
    seen = motion.groupBy("unit_id", bin_of.alias("bin")).agg(*[F.avg(_seen(r).cast("int")).alias(r) for r in ROOMS])
    lagged = gas.withColumn("lag", F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag)))).withColumn("bin", F.col("gas_bin") - F.col("lag"))

    def correlation(room: str) -> Column:
        deviations = F.stddev_samp("gas") * F.stddev_samp(room)
        return F.when(deviations > 0, F.covar_samp("gas", room) / deviations)

    common = lagged.join(seen, ["unit_id", "bin"]).groupBy("unit_id", "lag")
    by_lag = common.agg(F.count("*").alias("n_bins"), *[correlation(r).alias(r) for r in ROOMS]).where(F.col("n_bins") >= MIN_BINS)
    each = by_lag.unpivot(["unit_id", "lag", "n_bins"], ROOMS, "room", "r").where("r is not null")
    best = each.groupBy("unit_id", "room").agg(F.max(F.struct("r", "lag", "n_bins")).alias("best"))
    return best.select("unit_id", "room", (F.col("best.lag") * bin_minutes).alias("delay_min"), "best.r", "best.n_bins")


def gas_motion_delay(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """The delay between motion in each room and the gas score, to align both before comparing them."""
    return response_delay(events.detect_events(spark, root, model_path), frames(spark, root))


def daily_curves(spark: SparkSession, root: str) -> DataFrame:
    """Per home and UTC date the share of frames that saw somebody, hour by hour; 0 for hours without frames."""
    hour = utc_hour("ts")
    active = (flag_sum(ROOMS) > 0).cast("double")
    share = lambda h: F.coalesce(F.avg(F.when(hour == h, active)), F.lit(0.0))
    return frames(spark, root).groupBy("unit_id", utc_date("ts").alias("date")).agg(F.array(*[share(h) for h in HOURS]).alias("curve"))


def daily_activity_shapes(spark: SparkSession, root: str, k: int = 6, shapes_path: str | None = None) -> DataFrame:
    """The recurring shape that each home's day resembles most, and how far it is from it.

    Days with the largest distance are the oddest of all homes.  The shapes with
    their hourly values are written to ``shapes_path``.
    """
    shapes, matched = match_shapes(materialize(daily_curves(spark, root), "daily-curves"), k, len(HOURS))
    matched = materialize(matched.select("unit_id", "date", "shape", "distance"), "matched-curves")
    wide = shapes.select("shape", *[F.get("values", F.lit(h)).alias(name) for h, name in zip(HOURS, HOUR_COLUMNS)])
    wide.write.mode("errorifexists").parquet(shapes_path or scratch_path(spark, "activity-shapes"))
    return matched
