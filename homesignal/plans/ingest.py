"""Loading delivered rows into clean, date-partitioned tables.

The readings and presence tables are written whole: a re-run replaces them, so a
reading that a later delivery moved to another day leaves no row behind.  The
keyed store replaces single batches.  Days and batches are spread over as many
files as their size asks for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homesignal.functions.calendar import MICROS_PER_HOUR, utc_date
from homesignal.operators.deliveries import distinct_frames, latest_delivery
from homesignal.plans.gas_quality import validate_gas_readings
from homesignal.plans.workspace import scratch_path
from homesignal.sources import tables
from homesignal.sources.schemas import HOME_EXPORT
from homesignal.streaming.keyed_log import KeyedLog


def _write_by_day(df: DataFrame, path: str) -> None:
    """Replace a table partitioned by the UTC date of ``ts``.

    Rebalancing gathers small partitions and splits large ones, so no task
    holds a whole day of all homes.
    """
    (
        df.withColumn("day", utc_date("ts"))
        .hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("day")
        .parquet(path)
    )


def ingest_gas_readings(
    spark: SparkSession, root: str, output_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """One row per reading, the latest delivery winning, values exactly as delivered.

    With ``output_path`` the table is written partitioned by the UTC date of
    ``ts``; with ``quarantine_path`` readings failing validation are written
    to that side table with their reasons.
    """
    clean = latest_delivery(tables.gas_readings(spark, root))
    if output_path is not None:
        _write_by_day(clean, output_path)
        clean = spark.read.schema(clean.schema.add("day", "date")).parquet(output_path).drop("day")
    if quarantine_path is not None:
        validate_gas_readings(spark, root, quarantine_path=quarantine_path)
    return clean


def ingest_presence_readings(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Distinct motion frames, all columns unchanged; written partitioned by UTC date when asked."""
    clean = distinct_frames(tables.presence_readings(spark, root))
    if output_path is not None:
        _write_by_day(clean, output_path)
        clean = spark.read.schema(clean.schema.add("day", "date")).parquet(output_path).drop("day")
    return clean


def import_home_exports(spark: SparkSession, exports: str, output_path: str) -> DataFrame:
    """Stack the CSV exports of all homes into one readings table, row for row.

    Nothing is filtered or merged: repeated deliveries and faulty values stay.
    """
    tables.home_exports(spark, exports).write.mode("errorifexists").parquet(output_path)
    return spark.read.schema(HOME_EXPORT).parquet(output_path)


# ---------------------------------------------------------------- keyed store


def upsert_batches(
    store: KeyedLog,
    deliveries: DataFrame,
    batches_per_job: int = 256,
    covers: Callable[[int, int], Column] = lambda first, last: F.lit(True),
) -> None:
    """Merge deliveries into the store by their ``batch``, oldest first.

    A restart resumes at the first uncommitted batch.  Rows that came after their
    batch was committed join the next one.  Several batches are written per Spark job
    to amortise job start-up.

    ``covers`` may name a condition on stored columns that all deliveries of the batches
    from ``first`` to ``last`` meet.  Each job then skips the files that hold none of them.
    """
    batch = F.col("batch")
    start = store.last_commit()
    current, late = deliveries, deliveries.limit(0)
    if start is not None:
        known = store.deliveries().where(batch <= start).select(*store.keys, store.version)
        late = deliveries.where(batch <= start).join(known, [*store.keys, store.version], "left_anti")
        current, late = deliveries.where(batch > start), late.withColumn("batch", F.lit(start + 1))
    ids = [r[0] for r in current.unionByName(late).select("batch").distinct().orderBy("batch").collect()]
    for i in range(0, len(ids), batches_per_job):
        first, last = ids[i], ids[i : i + batches_per_job][-1]
        rows = current.where(covers(first, last)).unionByName(late).where(batch.between(first, last))
        store.write_batches(rows, last)


def upsert_gas_store(
    spark: SparkSession, root: str, store_path: str | None = None, batch_hours: int = 1
) -> DataFrame:
    """Merge gas deliveries in batches of ``batch_hours`` of received_at into a store keyed by reading_id."""
    store = KeyedLog(spark, store_path or scratch_path(spark, "gas-store"), ["reading_id"], "received_at")
    g = tables.gas_readings(spark, root)
    batch = F.floor(F.unix_micros("received_at") / (MICROS_PER_HOUR * batch_hours)).cast("long")
    begins = lambda number: F.timestamp_micros(F.lit(number * MICROS_PER_HOUR * batch_hours))
    arrived = lambda first, last: (F.col("received_at") >= begins(first)) & (F.col("received_at") < begins(last + 1))
    upsert_batches(store, g.withColumn("batch", batch), covers=arrived)
    return store.read()
