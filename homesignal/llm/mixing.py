"""Mix document sources to target weights by balanced sampling.

Every source has a target in words.  A document is taken a whole number of
times, at most three: as often as its whole source fits into the target, and
once more with the probability that fills the rest.  Which documents get the
extra copy is decided by the cube method: the vector of probabilities moves
through the null space of the balancing constraints until nearly every entry is
0 or 1, so the chosen documents match the source's expected words and its
expected number of documents at the same time.

Large documents are settled first, against all others of their block at once, as
a few small ones could not make up for them.

The flight runs in blocks of bounded size.  Each block leaves at most two
undecided documents; these meet in fewer blocks in the next pass, until one
small landing problem per source remains, over a dozen small documents.

Null and empty texts have size 0.  Repeated rows are separate documents in the
plan; ``mix`` takes rows that share ``doc_id`` and source together.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homesignal.llm.tables import read, words
from homesignal.plans.workspace import materialize

MAX_COPIES = 3
BLOCK_ROWS = 4000
#: So many undecided documents of a source are left to the landing.
LANDING = 12


def rank_weight(rank: Column) -> Column:
    """Weights 1, 2, 3, repeating, by a source's place in code-point order."""
    return (F.pmod(rank - 1, F.lit(3)) + 1).cast("double")


def source_targets(sizes: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Each source's size and target.

    Targets share the total by weight and stop at ``max_copies`` times the
    source's size; what is cut off goes to the others by weight.  That ends at
    one common amount per unit of weight, which is found by going through the
    sources in the order in which they reach their limit.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    ranked = sources.withColumn("weight", rank_weight(F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))))
    limited = ranked.withColumn("limit", max_copies * F.col("source_size").cast("double"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = limited.withColumn("level", left / weight)
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level")))
    common = F.coalesce(open_level.over(everything)["level"], F.lit(float("inf")))
    return level.select("source", "source_size", "source_rows", F.least("limit", common * F.col("weight")).alias("target"))


def flight(chance: np.ndarray, size: np.ndarray, random: np.random.Generator, leave: int = 0) -> np.ndarray:
    """Move the probabilities to 0 or 1, keeping their sum and the expected size.

    Documents are settled from the first on.  While one moves, all others that are
    open give way a little, by their room and size; where they lack the room, some of
    them are settled before it.  Either end of the line is drawn so that every
    probability stays right on average.  It ends when no move keeps both sums, or
    with ``leave`` documents open.
    """
    chance = chance.astype(float).copy()
    for first in np.flatnonzero((chance > 0) & (chance < 1)):
        while 0 < chance[first] < 1:
            open_ = np.flatnonzero((chance > 0) & (chance < 1))
            if len(open_) <= leave:
                return chance
            others = open_[open_ != first]
            now, scaled = chance[others], size[others] / size[first]
            room = np.minimum(now, 1 - now)
            # Both sums stay if the others give way by room * (level + slope * scaled).
            count, held, squares = float(room.sum()), float(room @ scaled), float((room * scaled) @ scaled)
            spread = count * squares - held**2
            if spread > 1e-12 * count * squares:
                level, slope = (held - squares) / spread, (held - count) / spread
            elif count and abs(held / count - 1) < 1e-9:
                level, slope = -1 / count, 0.0
            else:
                break
            moved, now = np.append(others, first), np.append(now, chance[first])
            step = np.append(room * (level + slope * scaled), 1.0)
            pace = np.maximum(abs(step), 1e-15)
            up, down, rising = (1 - now) / pace, now / pace, step > 0
            ahead, back = np.where(rising, up, down).min(), np.where(rising, down, up).min()
            after = now + step * (ahead if random.random() * (ahead + back) < back else -back)
            chance[moved] = np.where(after < 1e-9, 0.0, np.where(after > 1 - 1e-9, 1.0, after))
    return chance


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Round the few open probabilities so that the expected size is met best.

    One document more or less counts as a tenth of the average size.
    """
    open_ = np.flatnonzero((chance > 0) & (chance < 1))
    chance = chance.copy()
    if len(open_):
        choices = np.array(list(product((0.0, 1.0), repeat=len(open_))))
        change = choices - chance[open_]
        chance[open_] = choices[np.argmin(abs(change @ size[open_]) + abs(change.sum(axis=1)) * size[open_].mean() / 10)]
    return chance


def _fly(seed: int, last: bool):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "order"], ascending=False, ignore_index=True)
        size = block["size"].to_numpy(dtype=float)
        random = np.random.default_rng([seed, int(block["order"].iloc[0]) % (1 << 63)])
        chance = flight(block["chance"].to_numpy(), size, random, LANDING if last else 0)
        return block.assign(chance=land(chance, size) if last else chance)

    return run


def plan_mix(sizes: DataFrame, max_copies: int = MAX_COPIES, block_rows: int = BLOCK_ROWS, seed: int = 1) -> DataFrame:
    """How often each row of (doc_id, source, size) is taken.

    Blocks are cut by a hash of the ``doc_id`` and their rows are put in order, so
    a rerun makes the same choice.  Large documents are settled first: what is
    left for the landing is small.
    """
    sizes = materialize(sizes.select("doc_id", "source", F.col("size").cast("long").alias("size")), "sizes")
    targets = materialize(source_targets(sizes, max_copies), "targets")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    joined = sizes.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
    rows = joined.select(
        "doc_id", "s.source", "size", "source_size", "source_rows", "target",
        F.floor(share + 1e-12).alias("copies"), F.greatest(share - F.floor(share + 1e-12), F.lit(0.0)).alias("chance"),
        F.xxhash64("doc_id").alias("order"),
    )
    settled = rows.where("chance = 0 or size = 0")
    moving = rows.where("chance > 0 and size > 0")
    most = targets.agg(F.max("source_rows")).first()[0] or 0
    done, level = [settled], 0
    while True:
        last = most <= block_rows
        blocks = F.ceil(F.col("source_rows") / F.lit(float(block_rows))).cast("int")
        cut = moving.withColumn("block", F.lit(0) if last else F.pmod(F.xxhash64("order", F.lit(level)), blocks).cast("int"))
        flown = cut.groupBy("source", "block").applyInPandas(_fly(seed + level, last), cut.schema).drop("block")
        flown = materialize(flown, "flight")
        done.append(flown.where("chance = 0 or chance = 1"))
        if last:
            break
        # Two rows are left of a block at most.
        moving = flown.where("chance > 0 and chance < 1").withColumn("source_rows", 2 * F.ceil(F.col("source_rows") / F.lit(float(block_rows))))
        most = 2 * -(-most // block_rows)
        level += 1
    plan = done[0]
    for part in done[1:]:
        plan = plan.union(part)
    return plan.select("doc_id", "source", "size", "source_size", "target", (F.col("copies") + F.col("chance")).cast("long").alias("copies"))


def _sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", F.size(words(F.col("text"))).alias("size"))


def mix(docs: DataFrame) -> DataFrame:
    """The documents of the mix with their ``copies``; those taken never are left out."""
    units = _sizes(docs).groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    taken = plan_mix(units).where("copies > 0").hint("merge").alias("t")
    same = F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")) & F.col("d.source").eqNullSafe(F.col("t.source"))
    others = [F.col(f"d.{name}") for name in docs.columns if name != "copies"]
    return docs.alias("d").join(taken, same).select(*others, "t.copies")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that the mix takes of every document, by source target."""
    plan = plan_mix(_sizes(read(spark, root, "documents")))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
