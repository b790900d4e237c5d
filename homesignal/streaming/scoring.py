"""Scores for gas readings as they arrive, with each home's recent past as state.

A home's state is what its next score needs: the readings around the moving
median's end and the last 360 corrected ones.  A micro-batch therefore costs in
proportion to its own readings and the number of homes, however long these have
been monitored.  Its readings are smoothed and scored in chunks, so a long backlog
of one home is spread over many tasks.

A reading is scored once the five readings after it have arrived, because its
median looks that far ahead.  Readings that come after a later one was already taken
up, repeated deliveries included, can't change scores that went out; they are
passed on marked ``late``, and ``plans.refresh`` puts their days right.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homesignal.functions.calendar import instant
from homesignal.functions.values import any_null
from homesignal.operators.components import NoiseModel
from homesignal.operators.deliveries import channels_nan_as_null
from homesignal.operators.hotelling import HISTORY_ROWS, flag_events, rolling_t2
from homesignal.operators.ordering import first_n
from homesignal.operators.scaling import affine
from homesignal.operators.smoothing import MEDIAN_AFTER, MEDIAN_BEFORE, rolling_median
from homesignal.plans import events
from homesignal.plans.events import CH, KEYS
from homesignal.plans.settings import CAMPAIGN, Periods
from homesignal.streaming.jobs import _paths, _run
from homesignal.streaming.sources import stream_table

SCORE_SCHEMA = "unit_id long, reading_id long, ts timestamp, t2 double, event int, late boolean"
#: ``corrected`` rows are a home's history, the others its last readings; ``scored`` ones have gone out.
STATE_SCHEMA = f"unit_id long, reading_id long, ts timestamp, {', '.join(f'{c} double' for c in CH)}, scored boolean, corrected boolean"


def latest_rows(df: DataFrame, n: int) -> DataFrame:
    """The last ``n`` rows of each home, numbered backwards in ``pos``."""
    return first_n(df, n, ["unit_id"], [F.desc("ts"), F.desc("reading_id")])


def split_late(batch: DataFrame, recent: DataFrame) -> DataFrame:
    """The latest delivery of each reading, marked ``late`` if its home is already past it."""
    row = F.max_by(F.struct("ts", *CH), "received_at").alias("row")
    new = batch.groupBy("unit_id", "reading_id").agg(row).select("unit_id", "reading_id", "row.*")
    place = F.struct("ts", "reading_id")
    last = recent.groupBy("unit_id").agg(F.max(place).alias("last"))
    return channels_nan_as_null(new).join(last, "unit_id", "left").withColumn("late", F.coalesce(place <= F.col("last"), F.lit(False))).drop("last")


def score_ready(series: DataFrame, history: DataFrame, matrix, offset) -> DataFrame:
    """Corrected rows with their scores: each home's ``history``, and the readings of ``series`` that are due."""
    waiting = series.groupBy("unit_id").agg((F.count(F.lit(1)) - MEDIAN_AFTER).alias("ready"))
    due = rolling_median(series, CH).join(waiting, "unit_id").where(~F.col("scored") & (F.col("seq") < F.col("ready")))
    corrected = affine(due.where(~any_null(CH)), CH, matrix, offset, CH).select(*KEYS, *CH, "scored")
    return flag_events(rolling_t2(history.unionByName(corrected), CH, carry=[*KEYS, *CH, "scored"]))


def start_reading_scores(
    spark: SparkSession,
    source_root: str,
    output_path: str,
    checkpoint_path: str,
    model: NoiseModel,
    mean: dict,
    std: dict,
    periods: Periods = CAMPAIGN,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Append a score for every monitored reading to ``output_path``, exactly once, over restarts."""
    readings = stream_table(spark, source_root, "gas_readings", max_files_per_trigger).where(F.col("ts") < instant(periods.monitored_end))
    matrix, offset = events.frozen_map(model, mean, std)
    # A batch that is repeated finds the state before it untouched: two copies take turns.
    states = [f"{checkpoint_path.rstrip('/')}/homes/{i}" for i in (0, 1)]

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = session.read.schema(STATE_SCHEMA).parquet(states[(batch_id - 1) % 2]) if batch_id else session.createDataFrame([], STATE_SCHEMA)
        recent = before.where(~F.col("corrected")).drop("corrected")
        new = split_late(batch.select(*KEYS, "received_at", *CH), recent)
        series = recent.unionByName(new.where(~F.col("late")).drop("late").withColumn("scored", F.lit(False)))
        scored = score_ready(series, before.where("corrected").drop("corrected"), matrix, offset).persist(StorageLevel.DISK_ONLY)
        try:
            late = new.where("late").select(*KEYS, F.lit(None).cast("double").alias("t2"), F.lit(0).alias("event"), "late")
            out = scored.where(~F.col("scored")).select(*KEYS, "t2", "event", F.lit(False).alias("late")).unionByName(late)
            out.write.mode("overwrite").parquet(f"{output_path.rstrip('/')}/batch={batch_id}")
            kept = latest_rows(series, MEDIAN_BEFORE + MEDIAN_AFTER).withColumn("scored", F.col("pos") > MEDIAN_AFTER)
            past = latest_rows(scored, HISTORY_ROWS).withColumn("scored", F.lit(True))
            state = [df.select(*KEYS, *CH, "scored", F.lit(c).alias("corrected")) for df, c in ((kept, False), (past, True))]
            state[0].unionByName(state[1]).write.mode("overwrite").parquet(states[batch_id % 2])
        finally:
            scored.unpersist()

    return _run(readings.writeStream.foreachBatch(update), checkpoint_path, wait)


def stream_reading_scores(
    spark: SparkSession, root: str, output_path: str | None = None, checkpoint_path: str | None = None
) -> DataFrame:
    """Score the readings present as a stream; each home's last five wait for the next ones."""
    path, checkpoint = _paths(spark, "reading-scores", output_path, checkpoint_path)
    out = f"{path.rstrip('/')}/scores"
    start_reading_scores(spark, root, out, checkpoint, events.noise_model(spark, root), *events.frozen_scaler(spark, root))
    return spark.read.schema(SCORE_SCHEMA).parquet(out).drop("batch")
