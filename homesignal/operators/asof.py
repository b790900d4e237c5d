"""As-of lookups: the latest earlier row of another series, within a time limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homesignal.functions.calendar import MICROS_PER_SECOND


def latest_before(
    rows: DataFrame, series: DataFrame, reach_s: int, by: Sequence[str] = ("unit_id",), ts: str = "ts", out: str = "latest"
) -> DataFrame:
    """Add ``out``: the latest row of ``series`` at most ``reach_s`` seconds before each row, or at its instant.

    ``series`` has one row per key and instant; its other columns become the
    fields of ``out``, which is null where nothing lies within reach.  Time is
    cut into buckets as long as the reach and every series row is copied to the
    next bucket, so one window per key and bucket finds the answer: pairs are
    never formed and no task holds a whole series.
    """
    by = list(by)
    reach = reach_s * MICROS_PER_SECOND
    values = [c for c in series.columns if c not in (*by, ts)]
    bucket = F.floor(F.unix_micros(ts) / reach)
    asked = rows.select(*by, ts, bucket.alias("_bucket"), F.struct(*rows.columns).alias("_row"))
    known = series.select(
        *by,
        ts,
        F.explode(F.array(bucket, bucket + 1)).alias("_bucket"),
        F.struct(F.col(ts).alias("_at"), *values).alias("_known"),
    )
    # At equal instants the series comes first, so that a row sees it.
    order = Window.partitionBy(*by, "_bucket").orderBy(ts, F.col("_row").isNotNull())
    found = (
        asked.unionByName(known, allowMissingColumns=True)
        .withColumn("_found", F.last("_known", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("_row").isNotNull())
    )
    near = F.unix_micros(ts) - F.unix_micros("_found._at") <= reach
    return found.select("_row.*", F.when(near, F.struct(*[F.col(f"_found.{c}").alias(c) for c in values])).alias(out))
