"""Saving and loading fitted noise models and scalers as Parquet tables.

A saved model never overwrites an existing one (``errorifexists``).  Models
store channel names next to their loadings, so scoring binds by name.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from homesignal.operators.components import MODEL_SCHEMA, NoiseModel


def save_table(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("errorifexists").parquet(path)


def try_read(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is saved there."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.limit(1).collect()
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def save_model(spark: SparkSession, model: NoiseModel, path: str) -> None:
    save_table(model.to_frame(spark), path)


def load_model(spark: SparkSession, path: str, channels=None) -> NoiseModel | None:
    df = try_read(spark, path, MODEL_SCHEMA)
    if df is None:
        return None
    return NoiseModel.from_rows(df.collect(), channels)
