"""Prepare a training corpus: filter, deduplicate, decontaminate, redact, mix.

Each stage takes the session, the documents that the one before it kept, and the
folder with the other tables, and returns documents with the same columns.  The
last one adds ``copies``, how often the mix takes a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homesignal.llm.contamination import remove_contaminated
from homesignal.llm.mixing import mix
from homesignal.llm.near_duplicates import keep_one_per_class
from homesignal.llm.personal_data import redact
from homesignal.llm.quality import filter_quality
from homesignal.llm.tables import read
from homesignal.plans.workspace import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that break a quality rule go."""
    return filter_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    return keep_one_per_class(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return remove_contaminated(docs, read(spark, root, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Personal data in the texts is replaced by its kind."""
    return redact(docs)


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sources are brought to their target sizes."""
    return mix(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("personal data", personal_data),
    ("source mix", source_mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of the folder, each written before the next."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
