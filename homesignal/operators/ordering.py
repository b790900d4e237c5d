"""Row order within long series without one task per series.

A unit's readings can be a large share of all data, so no operator here sorts
a whole unit in one task.  ``number_rows`` numbers rows through per-day counts
(a table of units x days), and ``overlapping_chunks`` cuts the numbered rows
into fixed-size chunks that carry copies of their neighbours' rows, so a
frame of N rows can be evaluated chunk by chunk in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homesignal.functions.calendar import utc_date


#: Rows that one task works on where Python does much for each.
TASK_ROWS = 100_000


def spread(df: DataFrame, by: Sequence[str], rows: int) -> DataFrame:
    """Group ``df``, about ``rows`` rows, by ``by`` into tasks of similar work.

    Spark sizes tasks by their bytes, which leaves most cores idle at the end of
    a step that takes long for few bytes.
    """
    return df.repartition(rows // TASK_ROWS + 1, *by)


def number_rows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str] = ("ts", "reading_id"),
    out: str = "seq",
) -> DataFrame:
    """Add ``out``: the 0-based position of each row within ``by`` in ``order``.

    The first ``order`` column must be a timestamp.  Rows are counted per key
    and UTC day; running totals over that small table give each day's offset,
    and ``row_number`` inside a (key, day) partition finishes the numbering.
    A day of one unit is bounded by its logger rate, so no task holds more.
    """
    by = list(by)
    day = "_seq_day"
    dated = df.withColumn(day, utc_date(order[0]))
    counts = dated.groupBy(*by, day).agg(F.count(F.lit(1)).alias("_seq_n"))
    before = Window.partitionBy(*by).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, day, F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_off"))
    within = Window.partitionBy(*by, day).orderBy(*order)
    return (
        dated.join(offsets, [*by, day])
        .withColumn(out, F.col("_seq_off") + F.row_number().over(within) - 1)
        .drop(day, "_seq_off")
    )


def overlapping_chunks(
    df: DataFrame,
    seq: str = "seq",
    size: int = 4096,
    before: int = 0,
    after: int = 0,
    chunk: str = "chunk",
    own: str = "own",
) -> DataFrame:
    """Assign ``chunk = seq div size`` and copy neighbour rows as context.

    Each chunk also receives the last ``before`` rows of the previous chunk
    and the first ``after`` rows of the next one, marked ``own = false``.
    Overlap is counted in rows, so it is exact across gaps in time.  One
    ``explode`` makes the copies in a single pass over the input.
    """
    if before > size or after > size:
        raise ValueError("chunk size must be at least the context on either side")
    c = F.floor(F.col(seq) / size).cast("long")
    pos = F.col(seq) - c * size
    first = F.when((pos < after) & (c > 0), c - 1).otherwise(c)
    last = F.when(pos >= size - before, c + 1).otherwise(c)
    return df.select(*[x for x in df.columns if x not in (chunk, own)], F.explode(F.sequence(first, last)).alias(chunk)).withColumn(
        own, F.col(chunk) == c
    )


def day_blocks(df: DataFrame, by: Sequence[str], ts: str = "ts", size: int = 4096, before: int = 0, after: int = 0) -> DataFrame:
    """Cut series into blocks of whole UTC days that start about every ``size`` rows.

    One row per key and ``day``: its own ``block``, and the first and last block
    that need the day's rows, because they lie within ``before`` rows ahead of the
    block or ``after`` rows behind it.  Rows that join this table reach their
    block in one shuffle, without being numbered first.
    """
    series = Window.partitionBy(*by).orderBy("day")
    days = df.groupBy(*by, utc_date(ts).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    end = F.sum("n").over(series)
    days = days.select(*by, "day", (end - F.col("n")).alias("start"), end.alias("end"))
    days = days.withColumn("block", F.floor(F.col("start") / size).cast("long"))
    # Every day listed has a row, so days further off than that many are never needed.
    near = F.collect_list(F.struct("block", "start", "end"))
    days = days.withColumns(
        {
            "_next": near.over(series.rowsBetween(1, max(before, 1))),
            "_last": near.over(series.rowsBetween(-max(after, 1), -1)),
        }
    )
    needed_by = F.filter("_next", lambda d: d["start"] - F.col("end") < before)
    needs = F.filter("_last", lambda d: F.col("start") - d["end"] < after)
    return days.select(
        *by,
        "day",
        (F.col("end") - F.col("start")).alias("n"),
        "block",
        F.coalesce(F.array_min(needs["block"]), "block").alias("first_block"),
        F.coalesce(F.array_max(needed_by["block"]), "block").alias("last_block"),
    )


def number_blocks(df: DataFrame, by: Sequence[str], block: str = "block", place: str = "place", out: str = "seq") -> DataFrame:
    """Add ``out``, each row's position in its series, from its position in its block.

    Only one row per block is sorted and sent to every executor; the rows stay where they are.
    """
    before = Window.partitionBy(*by).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(*by, block).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(*by, block, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return df.join(F.broadcast(offsets), [*by, block]).withColumn(out, F.col("_off") + F.col(place)).drop("_off", block, place)


def first_n(df: DataFrame, n: int, by: Sequence[str], order: Sequence[str], pos: str = "pos") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n in ``pos``.

    Spark plans ``row_number() <= n`` as a per-partition group limit before
    the shuffle, so each group sends at most ``n`` rows per input partition.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= n)
