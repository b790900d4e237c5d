"""Readers and column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[ \t-\r]+"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder, a Parquet file or a folder of them."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The runs of characters between white space, in order; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    none = F.array().cast("array<string>")
    return F.when(trimmed == "", none).otherwise(F.split(trimmed, SPACE_RUN))


def characters(text: Column, listed: str) -> Column:
    """How many characters of the text are in the list."""
    return F.length(text) - F.length(F.translate(text, listed, ""))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def window_hashes(tokens: Column, width: int) -> Column:
    """A 64-bit hash for each run of ``width`` consecutive words.

    Hashes of longer runs are made from pairs of shorter ones, so the work per
    word grows with the logarithm of the width.
    """

    def joined(left: Column, right: Column, shift: int) -> Column:
        n = F.greatest(F.least(F.size(left), F.size(right) - shift), F.lit(0))
        pairs = F.slice(left, F.lit(1), n), F.slice(right, F.lit(shift + 1), n)
        return F.zip_with(*pairs, lambda a, b: F.xxhash64(a, b))

    def grow(single: Column, current: Column, size: int) -> Column:
        if size == width:
            return current
        if 2 * size <= width:
            return bind(joined(current, current, size), lambda doubled: grow(single, doubled, 2 * size))
        return bind(joined(current, single, size), lambda longer: grow(single, longer, size + 1))

    return bind(F.transform(tokens, lambda word: F.xxhash64(word)), lambda single: grow(single, single, 1))


def fraction_of(*columns: str | Column) -> Column:
    """A number from 0 to 1 that depends on the columns only, for samples that reruns repeat."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / float(1 << 52)


def fold(parts: int) -> Column:
    """A document's fold, by the CRC-32 of its number as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % parts
