"""Noise models that follow the sensors: one per date, and how far each home's drift turns.

Sensors age, so a drift model learned once stops fitting.  Motion sensors tell on which
days nobody was home; these days' smoothed readings are summarised once per home and
day, and every model here is put together from such summaries.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField

from homesignal.functions.calendar import utc_date
from homesignal.functions.values import any_null, flag_sum
from homesignal.operators.components import NoiseModel
from homesignal.operators.daily_moments import daily_moments, from_moments, merge_moments
from homesignal.operators.scaling import Moments
from homesignal.operators.smoothing import daily_rolling_median
from homesignal.plans.events import CH, readings
from homesignal.plans.presence import frames
from homesignal.plans.workspace import scratch_path
from homesignal.sources.schemas import ROOMS

MIN_ROWS = 10
#: Homes are merged in so many parts before a date's parts are.
PARTS = 64
NEGLIGIBLE = 1e-9


def empty_days(spark: SparkSession, root: str) -> DataFrame:
    """Homes and UTC dates on which motion sensors reported and saw nobody."""
    days = frames(spark, root).groupBy("unit_id", utc_date("ts").alias("date")).agg(F.max(flag_sum(ROOMS) > 0).alias("active"))
    return days.where(~F.col("active")).drop("active")


def empty_day_moments(spark: SparkSession, root: str, summaries_path: str | None = None) -> DataFrame:
    """Summaries of the smoothed readings of each home's empty days, kept in a table.

    Merging the summaries of a period gives its model without its readings.
    """
    path = summaries_path or scratch_path(spark, "empty-day-moments")
    empty = readings(spark, root).withColumn("date", utc_date("ts")).join(empty_days(spark, root), ["unit_id", "date"], "left_semi")
    smooth = daily_rolling_median(empty.drop("date"), CH).where(~any_null(CH))
    summaries = daily_moments(smooth, CH)
    summaries.write.mode("errorifexists").parquet(path)
    return spark.read.schema(summaries.schema).parquet(path)


MODEL_FIELDS = [
    StructField("component", IntegerType()),
    StructField("channel", StringType()),
    StructField("n_rows", LongType()),
    StructField("eigenvalue", DoubleType()),
    StructField("loading", DoubleType()),
]


def _model_rows(moments: Moments) -> pd.DataFrame:
    """The components of a period's standardized channels; none for a period with few rows."""
    if moments.n < MIN_ROWS:
        return pd.DataFrame(columns=[f.name for f in MODEL_FIELDS])
    rows = NoiseModel.from_correlation(moments.channels, moments.correlation()).rows()
    clear = lambda value: 0.0 if abs(value) < NEGLIGIBLE else value
    return pd.DataFrame(
        [(component, channel, moments.n, clear(eigenvalue), clear(loading)) for component, channel, loading, eigenvalue in rows],
        columns=[f.name for f in MODEL_FIELDS],
    )


def rolling_noise_model(
    spark: SparkSession, root: str, days: int = 8, summaries_path: str | None = None, models_path: str | None = None
) -> DataFrame:
    """For every date the drift model of all homes' empty days among the ``days`` dates before it.

    With ``models_path`` each date's model is saved below ``as_of=<date>``, where
    scoring jobs load it as their noise model.
    """
    summaries = empty_day_moments(spark, root, summaries_path)
    parts = merge_moments(summaries.withColumn("part", F.pmod(F.xxhash64("unit_id"), F.lit(PARTS))), CH, ["date", "part"])
    dates = merge_moments(parts, CH, ["date"])
    following = dates.withColumn("as_of", F.explode(F.sequence(F.date_add("date", 1), F.date_add("date", days))))
    models = from_moments(following, CH, ["as_of"], MODEL_FIELDS, _model_rows)
    if models_path is None:
        return models
    models.write.mode("errorifexists").partitionBy("as_of").parquet(models_path)
    return spark.read.schema(models.schema).parquet(models_path).select(*models.columns)


DIRECTION_FIELDS = [StructField("n", LongType()), StructField("axis", ArrayType(DoubleType()))]


def _drift_direction(moments: Moments) -> pd.DataFrame:
    """The first component of a period, unless it has few rows or no channel varies."""
    known = moments.n >= MIN_ROWS and (moments.std > 0).any()
    axes = [NoiseModel.from_correlation(moments.channels, moments.correlation()).axis(1)] if known else []
    return pd.DataFrame({"n": [moments.n] * len(axes), "axis": pd.Series(axes, dtype=object)})


def noise_model_ageing(spark: SparkSession, root: str, summaries_path: str | None = None) -> DataFrame:
    """The angle by which each home's drift direction turned from one empty period to the next.

    Empty days in a row are one period.  A large angle says that a noise model from
    the earlier period no longer fits.
    """
    by_date = Window.partitionBy("unit_id").orderBy("date")
    summaries = empty_day_moments(spark, root, summaries_path)
    periods = summaries.withColumn("run", F.date_sub("date", F.row_number().over(by_date)))
    periods = periods.withColumn("day", F.min("date").over(Window.partitionBy("unit_id", "run")))
    directions = from_moments(periods, CH, ["unit_id", "day"], DIRECTION_FIELDS, _drift_direction)
    before = lambda column: F.lag(column).over(Window.partitionBy("unit_id").orderBy("day"))
    pairs = directions.select(
        "unit_id",
        before("day").alias("from_day"),
        F.col("day").alias("to_day"),
        before("n").alias("from_rows"),
        F.col("n").alias("to_rows"),
        F.zip_with(before("axis"), "axis", lambda a, b: a * b).alias("products"),
    )
    cosine = F.abs(F.aggregate("products", F.lit(0.0), lambda total, x: total + x))
    return pairs.where("from_day is not null").select(
        "unit_id", "from_day", "to_day", "from_rows", "to_rows", F.degrees(F.acos(F.least(cosine, F.lit(1.0)))).alias("angle_deg")
    )
