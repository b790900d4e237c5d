"""Readers for the monitoring tables.

Each table lives under ``<root>/<name>.parquet`` (a file or a folder of
files).  Readers apply the declared schema, so column pruning and filter
pushdown reach the Parquet scan and no job pays for schema inference.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from homesignal.plans.workspace import materialize
from homesignal.sources.models import try_read
from homesignal.sources.schemas import EXPORT_TIME_FORMAT, HOME_EXPORT, TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one monitoring table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def gas_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gas_readings")


def presence_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "presence_readings")


def clean_gas_readings(spark: SparkSession, root: str) -> DataFrame | None:
    """The folder's table of single readings by ``day``, or None where there is none."""
    schema = TABLES["gas_readings"]
    return try_read(spark, table_path(root, "clean_gas_readings"), StructType([*schema.fields, StructField("day", DateType())]))


def units(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "units")


def unit_absences(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "unit_absences")


def sites(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sites")


def channel_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "channel_catalog")


def home_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Headed CSV exports of single homes, stacked under their unit keys.

    The files of a home lie below ``unit_id=<key>``, as they do not name it
    themselves.  Columns are matched by header name, in whatever order a file has
    them; other columns are left out.  Each file's header is looked up once and kept
    in a small table.  Only the few different headers reach the driver, however many
    homes there are.
    """
    read = {f.name: f for f in HOME_EXPORT.fields if f.name != "unit_id"}
    value, header = F.col("value"), F.col("header")
    lines = spark.read.option("recursiveFileLookup", True).text(folder)
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines = lines.select("value", F.col("_metadata.file_path").alias("file"), place.alias("line")).where(F.trim("value") != "")
    # Lines that name every column are headers, the first one of a file or repeats of it.
    named = F.collect_list(F.when(reduce(and_, map(value.contains, read)), value))
    found = lines.groupBy("file").agg(F.min_by("value", "line").alias("header"), named.alias("named"))
    home = F.regexp_extract("file", "unit_id=([^/]+)", 1).alias("home")
    repeats = F.slice(F.filter("named", lambda line: line == header), 2, F.size("named")).alias("repeats")
    headers = materialize(found.select("file", home, "header", repeats), "export-headers")
    layouts = [row["header"] for row in headers.select("header").distinct().collect()]
    if not layouts:
        return spark.createDataFrame([], HOME_EXPORT)

    def parsed(layout: str) -> Column:
        names = [c.strip('"') for c in layout.split(",")]
        schema = StructType([read.get(c, StructField(f"_{i}", StringType())) for i, c in enumerate(names)])
        return F.when(header == layout, F.from_csv("value", schema.simpleString(), {"timestampFormat": EXPORT_TIME_FORMAT}))

    # A line is parsed in a step of its own: taking columns from the expression itself would parse it once for each.
    rows = lines.join(headers, "file").where(value != header)
    unit = F.col("home").cast("long").alias("unit_id")
    rows = rows.select(unit, *[parsed(layout).alias(f"layout_{i}") for i, layout in enumerate(layouts)])
    column = lambda c: F.coalesce(*[F.col(f"layout_{i}")[c] for i in range(len(layouts))]).alias(c)
    # A header that comes again further down counts as a row without values.
    empty = headers.select("home", F.explode("repeats")).select(unit)
    return rows.select("unit_id", *map(column, read)).unionByName(empty, allowMissingColumns=True).select(*HOME_EXPORT.names)
