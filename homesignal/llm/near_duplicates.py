"""Join documents whose five-word shingle sets have a Jaccard similarity of 0.8 or more.

Texts with equal shingle sets are one *copy class*: they are counted, not
compared.  Each class gets MinHash bands, whose number and length follow from
the wanted recall; classes that agree in a band meet in a bucket.  Large
buckets are cut into blocks, and every pair of blocks is one bounded task that
verifies its pairs on the full shingle sets.  A task returns counts and one
edge per class rather than pairs, so the output grows with the documents even
where thousands of near copies link to each other.

Texts under five words form a single shingle of all their words.  Null texts
and texts without words link to nothing.  Case is ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesignal.llm.shingles import mix, shingle_hashes, texts_words
from homesignal.llm.tables import read
from homesignal.plans.workspace import materialize

WIDTH = 5
SIMILARITY = 0.8
RECALL = 0.999
BLOCK = 512
COLUMNS = 2048


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, limit: int = 80) -> tuple[int, int]:
    """Number of bands and hashes per band: the longest bands that reach the
    recall at the similarity with at most ``limit`` hashes in all."""
    best = None
    for rows in range(1, limit + 1):
        chance = similarity**rows
        bands = 1 if chance >= recall else math.ceil(math.log(1 - recall) / math.log(1 - chance))
        if bands * rows <= limit:
            best = bands, rows
    if best is None:
        raise ValueError("no banding reaches this recall within the limit of hashes")
    return best


def shingle_sets(texts: pd.Series, width: int = WIDTH) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for found in texts_words([(t or "").lower() for t in texts]):
        yield np.unique(shingle_hashes(found, min(width, len(found)))) if len(found) else found


def set_key(hashes: np.ndarray) -> bytes | None:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None


def band_values(hashes: np.ndarray, bands: int, rows: int) -> list[int]:
    """One value per band from that band's MinHash values."""
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(bands * rows, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start : start + 4096]
        least = np.minimum(least, np.array([(part * f).min() for f in factors]))
    value = np.zeros(bands, dtype=np.uint64)
    for row in mix(least).reshape(bands, rows).T:
        value = mix(value + row)
    return value.view(np.int64).tolist()


def _signatures(width: int, bands: int, rows: int):
    def run(texts: pd.Series) -> pd.DataFrame:
        sets = list(shingle_sets(texts, width))
        values = [band_values(h, bands, rows) if len(h) else None for h in sets]
        return pd.DataFrame({"key": [set_key(h) for h in sets], "bands": values})

    return F.pandas_udf(run, "key binary, bands array<long>")


def _sets(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [h for h in shingle_sets(batch["text"], width) if len(h)]
            yield pd.DataFrame({"key": [set_key(h) for h in found], "hashes": [h.view(np.int64) for h in found]})

    return run


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, by products of 0/1 matrices.

    Hashes that only one set has can't be shared and are left out first.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    column = np.cumsum(common) - 1
    keep = common[place]
    owner, column = owner[keep], column[place[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int(common.sum()), COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        part = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        total += part @ part.T
    return total


def _verify(similarity: float):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        """Links within one block, or between two, that no earlier band finds."""
        block = block.drop_duplicates(["key", "part"]).sort_values("first_id", kind="stable", ignore_index=True)
        sizes = np.array([len(h) for h in block["hashes"]], dtype=np.float64)
        shared = _shared([np.asarray(h) for h in block["hashes"]])
        linked = shared * (1 + similarity) >= similarity * (sizes[:, None] + sizes[None, :]) - 1e-6
        values = np.array(block["bands"].tolist())
        for earlier in range(int(block["band"].iloc[0])):
            linked &= values[:, None, earlier] != values[None, :, earlier]
        part = block["part"].to_numpy()
        if block["low"].iloc[0] != block["high"].iloc[0]:
            linked &= part[:, None] != part[None, :]
        np.fill_diagonal(linked, False)
        links = linked @ block["copies"].to_numpy(dtype=np.int64)
        root = np.arange(len(block))
        while True:
            least = np.minimum(root, np.where(linked, root[None, :], len(block)).min(axis=1))
            least = least[least]
            if (least == root).all():
                break
            root = least
        found = links > 0
        ids = block["first_id"].to_numpy()
        return pd.DataFrame({"key": block["key"][found], "first_id": ids[found], "root": ids[root][found], "links": links[found]})

    return run


def components(edges: DataFrame) -> DataFrame:
    """The least node of each node's connected component, for columns u and v.

    Alternates large-star and small-star steps until every node points at a
    root; each round is written out, and the number of rounds grows with the
    logarithm of the longest path.
    """
    stars = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct()
    stars = materialize(stars, "stars")
    while not stars.join(stars.select(F.col("u").alias("v")).distinct(), "v", "left_semi").isEmpty() or _split(stars):
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", F.col("m").alias("v")))
        stars = materialize(small.where("u > v").distinct(), "stars")
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _split(stars: DataFrame) -> bool:
    """Whether some node points at two others."""
    return not stars.groupBy("u").count().where("count > 1").isEmpty()


def link_documents(
    docs: DataFrame, width: int = WIDTH, similarity: float = SIMILARITY, recall: float = RECALL, digest: bool = False
) -> DataFrame:
    """Each document's class and its number of links to other documents.

    A class is a connected component of links and is named by its least
    ``doc_id``; exact copies link to each other.  ``digest`` adds the MD5 of each text,
    which tells documents apart that share a ``doc_id``.
    """
    bands, rows = choose_bands(similarity, recall)
    texts = docs.select("doc_id", "text")
    named_by = ["doc_id", *["digest"] * digest]
    signing = texts.withColumn("digest", F.md5("text")) if digest else texts
    signed = materialize(signing.select(*named_by, _signatures(width, bands, rows)("text").alias("s")), "signatures")
    signed = signed.select(*named_by, "s.key", "s.bands")
    classes = materialize(
        signed.where("key is not null").groupBy("key").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("bands").alias("bands")
        ),
        "copy-classes",
    )
    spread = classes.select("key", F.posexplode("bands").alias("band", "value"))
    buckets = spread.groupBy("band", "value").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("members"))
    # Buckets with the same members differ only in their band; the first one does for all.
    chosen = buckets.where("n > 1").groupBy("n", "members").agg(F.min(F.struct("band", "value")).alias("b"))
    chosen = materialize(chosen.select("b.band", "b.value", "n"), "buckets")
    members = materialize(spread.join(chosen, ["band", "value"]).join(classes, "key"), "bucket-members")

    # The ids grow with the documents: they are merged, never broadcast.
    wanted = members.select(F.col("first_id").alias("doc_id")).distinct().hint("merge")
    sets = texts.join(wanted, "doc_id", "left_semi").mapInPandas(_sets(width), "key binary, hashes array<long>")
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = members.withColumn("part", F.pmod(F.xxhash64("key"), parts).cast("int"))
    meeting = placed.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    meeting = meeting.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    found = (
        meeting.drop("other")
        .join(sets, "key")
        .groupBy("band", "value", "low", "high")
        .applyInPandas(_verify(similarity), "key binary, first_id long, root long, links long")
    )
    found = materialize(found, "links")
    roots = components(found.select(F.col("first_id").alias("u"), F.col("root").alias("v")))
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    # Another text may share the number of one that has near copies.
    class_id = F.coalesce(F.when(F.col("links").isNotNull(), F.col("root")), "first_id")
    named = (
        classes.select("key", "first_id", "copies")
        .join(links, "key", "left")
        .join(roots.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("key", class_id.alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return signed.join(named, "key", "left").select(
        *named_by, F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each class the least ``doc_id`` stays.

    A row that repeats another in ``doc_id`` and text is a copy, too.
    """
    linked = link_documents(docs, digest=True)
    copies = linked.where("doc_id != class_id").select(F.col("doc_id").alias("copy_id"), "digest").distinct().hint("merge")
    text = "text_digest".ljust(1 + max(map(len, docs.columns)), "_")
    known = docs.withColumn(text, F.md5("text"))
    kept = known.join(copies, (known["doc_id"] == copies["copy_id"]) & (known[text] == copies["digest"]), "left_anti")
    return kept.dropDuplicates(["doc_id", text]).drop(text)


def near_duplicate_links(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return link_documents(read(spark, root, "documents"))
