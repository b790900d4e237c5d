"""Writers for result tables and exported series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType, TimestampType

from homesignal.sources.schemas import EXPORT_TIME_FORMAT, GAS_CHANNELS

LABELLED_SCHEMA = StructType(
    [
        StructField("unit_id", LongType()),
        StructField("reading_id", LongType()),
        StructField("ts", TimestampType()),
        *[StructField(c, DoubleType()) for c in GAS_CHANNELS],
        StructField("event", IntegerType()),
    ]
)


def write_csv_ordered(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Headed CSV in global ``order``: range-partitioned, sorted within each file.

    Part files follow the key ranges, so reading them in name order gives the
    rows in order without a single-task sort.
    """
    (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", EXPORT_TIME_FORMAT)
        .csv(path)
    )


def read_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("timestampFormat", EXPORT_TIME_FORMAT)
        .schema(LABELLED_SCHEMA)
        .csv(path)
    )
