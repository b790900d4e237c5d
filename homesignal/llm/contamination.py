"""Find benchmark items that leaked into documents.

An item counts as leaked into a document if at least 80% of its distinct
five-word shingles occur there, in any order and at any distance, so a short
test item is found inside a document of any length.

Items are partitioned by size.  Each size class keeps that many of an item's
smallest shingle hashes (a bottom-k MinHash sketch) that a document holding
80% of the item must share at least one of them: an item of n shingles can
lose n/5 of them, so n/5 + 1 are enough.  The sketch search therefore misses
nothing; the candidates it finds are verified on the full shingle sets.

Punctuation, quotes, brackets and markup around a word don't belong to it, so an
item is also found where a document quotes it.  Signs inside a word (``x+1``) and
operators between blanks (``a - b``) count.

Null texts and texts under five words hold no shingle: as documents they
contain nothing, as items they are found nowhere.  Rows that share a
``doc_id`` are reported once with their best containment, and so are items that
share an ``item_id`` or have none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homesignal.llm.tables import bind, read, window_hashes, words
from homesignal.plans.workspace import materialize

WIDTH = 5
CONTAINMENT = 0.8

_WORD = r"\p{L}\p{M}\p{N}"
_BLANK = r"\s\p{Z}"
_STOPS = r"\p{Ps}\p{Pe}\p{Pi}\p{Pf}.,:;!?\u2026\u00a1\u00bf\"'"
_SIGN = rf"[^{_BLANK}{_WORD}{_STOPS}]"
#: What separates words besides white space: stops, quotes and brackets anywhere,
#: other signs at the edge of a word, and the signs of tags and tables next to anything.
#: The first test only skips the commonest characters quickly.
AROUND_WORDS = "(?![a-z0-9 ])(?:" + "|".join((
    rf"[{_STOPS}\p{{Z}}&&[^ ]]+",
    rf"(?<=[{_WORD}{_STOPS}]){_SIGN}++(?![{_WORD}])",
    rf"(?<=^|[{_BLANK}{_STOPS}]){_SIGN}++(?=[^{_BLANK}])",
    r"(?<=\S)[<>|]|[<>|](?=\S)",
)) + ")"


def shingles(text: Column, width: int = WIDTH) -> Column:
    """The hashes of a text's runs of ``width`` words, ignoring case and punctuation."""
    return window_hashes(bind(F.regexp_replace(F.lower(text), AROUND_WORDS, " "), words), width)


def item_sketches(items: DataFrame, width: int = WIDTH, containment: float = CONTAINMENT) -> DataFrame:
    """Each item's distinct shingles and, by its size class, its smallest hashes."""
    sets = items.select("item_id", F.array_distinct(shingles(F.col("text"), width)).alias("hashes"))
    sized = sets.select("item_id", F.sort_array("hashes").alias("hashes"), F.size("hashes").alias("n_shingles"))
    sized = sized.withColumn("set_key", F.xxhash64("hashes"))
    size_class = F.pow(F.lit(2.0), F.ceil(F.log2("n_shingles")))
    keep = F.floor(size_class * (1 - containment) + 1e-9).cast("int") + 1
    return sized.where("n_shingles > 0").withColumn("sketch", F.slice("hashes", F.lit(1), keep))


def find_items(
    docs: DataFrame, items: DataFrame, width: int = WIDTH, containment: float = CONTAINMENT
) -> DataFrame:
    """Pairs of document and item with the share of the item that the document holds.

    The sketches are written first, so that Spark knows their size when it
    chooses between broadcasting them and shuffling both sides.
    """
    sketches = materialize(item_sketches(items, width, containment), "item-sketches")
    probes = materialize(sketches.select("item_id", "set_key", F.explode("sketch").alias("hash")), "item-probes")
    texts = docs.select("doc_id", "text")
    searched = texts.select("doc_id", F.explode_outer(shingles(F.col("text"), width)).alias("hash"))
    pairs = materialize(searched.join(probes, "hash").select("doc_id", "item_id", "set_key").distinct(), "item-candidates")

    same_doc = F.col("d.doc_id").eqNullSafe(F.col("p.doc_id"))
    found = texts.alias("d").join(pairs.select("doc_id").distinct().alias("p"), same_doc, "left_semi")
    held = found.select("doc_id", F.array_distinct(shingles(F.col("text"), width)).alias("held"))
    verified = (
        held.alias("d")
        .join(pairs.alias("p"), same_doc)
        .join(sketches.alias("s"), F.col("p.item_id").eqNullSafe(F.col("s.item_id")) & (F.col("p.set_key") == F.col("s.set_key")))
        .select("d.doc_id", "p.item_id", "n_shingles", F.size(F.array_intersect("hashes", "held")).alias("n_shared"))
    )
    held_share = (F.col("n_shared") / F.col("n_shingles")).alias("containment")
    best = verified.groupBy("doc_id", "item_id").agg(F.max(F.struct(held_share, "n_shingles", "n_shared")).alias("b"))
    return best.select("doc_id", "item_id", "b.n_shingles", "b.n_shared", "b.containment").where(F.col("containment") >= containment)


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged."""
    leaked = find_items(docs, items).select("doc_id").distinct()
    return docs.alias("d").join(leaked.alias("l"), F.col("d.doc_id").eqNullSafe(F.col("l.doc_id")), "left_anti")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, and which."""
    return find_items(read(spark, root, "documents"), read(spark, root, "benchmark"))
