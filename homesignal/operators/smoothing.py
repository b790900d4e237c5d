"""Moving-median smoothing of sensor channels.

The frame covers ``before`` rows before and ``after`` rows after the current
one (6 and 5 by default, 12 rows in all), counts rows rather than time, and
shrinks at the ends of a series.  Nulls are skipped; an even number of values
averages the middle two; an all-null frame gives null.

Rows are cut into chunks with the neighbours their frames need, and each chunk's
frames are sorted with NumPy, all channels at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from homesignal.functions.calendar import utc_date
from homesignal.operators.ordering import number_rows, overlapping_chunks, spread
from homesignal.operators.scaling import row_moments

MEDIAN_BEFORE = 6
MEDIAN_AFTER = 5
#: Rows whose frames are sorted together; few enough to stay in the processor's cache.
FRAME_ROWS = 512


def _sorting_steps(n: int) -> Iterator[tuple[int, int]]:
    """Pairs of places whose values, put in order one pair after the other, sort ``n`` values (Batcher's merge exchange)."""
    top = 1 << max(n - 1, 0).bit_length() >> 1
    p = top
    while p:
        q, r, d = top, 0, p
        while True:
            yield from ((i, i + d) for i in range(n - d) if i & p == r)
            if q == p:
                break
            q, r, d = q >> 1, p, q - p
        p >>= 1


def _middle(ordered: np.ndarray) -> np.ndarray:
    """The median of each row of sorted values that end in NaN where there are none."""
    n = np.count_nonzero(~np.isnan(ordered), axis=1)[:, None]
    low, high = (np.take_along_axis(ordered, i, axis=1)[:, 0] for i in (np.maximum(n - 1, 0) // 2, n // 2))
    return 0.5 * low + 0.5 * high


def frame_medians(values: np.ndarray, before: int, after: int) -> np.ndarray:
    """Median of each row's frame per column, NaN meaning no value; frames shrink at both ends.

    Many frames are sorted at once by the same steps.  Those that lack a value come
    out as NaN and are sorted again on their own.
    """
    width = before + 1 + after
    gap = [np.full((n, values.shape[1]), np.nan) for n in (before, after)]
    padded = np.concatenate([gap[0], values, gap[1]])
    steps = list(_sorting_steps(width))
    out = np.empty(values.shape)
    for start in range(0, len(values), FRAME_ROWS):
        rows = min(FRAME_ROWS, len(values) - start)
        frame = [padded[start + i : start + i + rows].copy() for i in range(width)]
        spare = np.empty_like(frame[0])
        for i, j in steps:
            np.minimum(frame[i], frame[j], out=spare)
            np.maximum(frame[i], frame[j], out=frame[j])
            frame[i], spare = spare, frame[i]
        out[start : start + rows] = 0.5 * frame[(width - 1) // 2] + 0.5 * frame[width // 2]
    row, column = np.nonzero(np.isnan(out))
    if len(row):
        out[row, column] = _middle(np.sort(sliding_window_view(padded, width, axis=0)[row, column], axis=1))
    return out


def _ordered_medians(table: pa.Table, channels: Sequence[str], order: Sequence[str], before: int, after: int) -> tuple[pa.Table, np.ndarray]:
    """The rows in ``order``, nulls first, and the medians of their channels."""
    keys = [(c, "ascending") for c in order]
    table = table.take(pc.sort_indices(table, sort_keys=keys, null_placement="at_start"))
    return table, frame_medians(np.column_stack([table[c].to_numpy().astype(np.float64) for c in channels]), before, after)


def _with_medians(table: pa.Table, channels: Sequence[str], medians: np.ndarray) -> pa.Table:
    for i, c in enumerate(channels):
        table = table.set_column(table.column_names.index(c), c, pa.array(medians[:, i], from_pandas=True))
    return table


def _smooth_chunks(numbered: DataFrame, channels: Sequence[str], by: Sequence[str], before: int, after: int, chunk_rows: int) -> DataFrame:
    """Medians of rows numbered by ``seq`` within ``by``, chunk by chunk."""
    chunks = overlapping_chunks(numbered, "seq", chunk_rows, before, after)
    fields = [StructField(f.name, DoubleType() if f.name in channels else f.dataType) for f in chunks.schema if f.name != "own"]

    def smooth(table: pa.Table) -> pa.Table:
        table = table.sort_by("seq")
        values = np.column_stack([table[c].to_numpy().astype(np.float64) for c in channels])
        medians = frame_medians(values, before, after)
        return _with_medians(table, channels, medians).filter(table["own"]).drop_columns("own")

    return chunks.groupBy(*by, "chunk").applyInArrow(smooth, StructType(fields))


def rolling_median(
    df: DataFrame,
    channels: Sequence[str],
    by: Sequence[str] = ("unit_id",),
    order: Sequence[str] = ("ts", "reading_id"),
    before: int = MEDIAN_BEFORE,
    after: int = MEDIAN_AFTER,
    chunk_rows: int = 4096,
) -> DataFrame:
    """Replace each channel by its moving median within ``by``.

    Channels must already have NaN turned into null.  Rows are numbered per
    series, cut into chunks of ``chunk_rows`` with ``before``/``after`` rows of
    context, and smoothed per (series, chunk): a hot unit is spread over
    many tasks instead of one.  Returns the input columns plus ``seq`` and
    ``chunk`` (the chunk that owns the row).
    """
    return _smooth_chunks(number_rows(df, by, order), channels, by, before, after, chunk_rows)


def complete_medians(
    df: DataFrame,
    days: DataFrame,
    channels: Sequence[str],
    rows: int,
    by: Sequence[str] = ("unit_id",),
    order: Sequence[str] = ("ts", "reading_id"),
    before: int = MEDIAN_BEFORE,
    after: int = MEDIAN_AFTER,
    moments: bool = False,
) -> DataFrame:
    """The moving median of long series, without rows that have no value in some channel.

    ``days`` are the ``day_blocks`` of ``df`` for the same frame, ``rows`` is about
    how many rows it has.  Returns the
    input columns plus ``block`` and the row's ``place`` among the block's rows.  With
    ``moments`` each block's first row also notes the moments of the whole block (see
    ``noted_moments``), so that pooling them need not read all rows again.
    """
    columns = df.columns
    blocks = df.withColumn("day", utc_date(order[0])).join(days.drop("n").withColumnRenamed("block", "_own"), [*by, "day"])
    blocks = blocks.withColumn("block", F.explode(F.sequence("first_block", "last_block")))
    blocks = blocks.select(*columns, "block", (F.col("block") == F.col("_own")).alias("own"))
    fields = [StructField(f.name, DoubleType() if f.name in channels else f.dataType) for f in blocks.schema if f.name != "own"]

    def smooth(table: pa.Table) -> pa.Table:
        table, medians = _ordered_medians(table, channels, order, before, after)
        kept = table["own"].to_numpy() & ~np.isnan(medians).any(axis=1)
        table = _with_medians(table.drop_columns("own").filter(pa.array(kept)), channels, medians[kept])
        table = table.append_column("place", pa.array(np.arange(len(table))))
        if not moments:
            return table
        noted = [np.hstack([np.ravel(part) for part in row_moments(medians[kept])])] if len(table) else []
        return table.append_column("moments", pa.array(noted + [None] * (len(table) - 1), pa.list_(pa.float64())))

    placed = StructType([*fields, StructField("place", LongType()), *([StructField("moments", ArrayType(DoubleType()))] if moments else [])])
    return spread(blocks, [*by, "block"], rows).groupBy(*by, "block").applyInArrow(smooth, placed)


def daily_rolling_median(
    df: DataFrame,
    channels: Sequence[str],
    by: Sequence[str] = ("unit_id",),
    order: Sequence[str] = ("ts", "reading_id"),
    before: int = MEDIAN_BEFORE,
    after: int = MEDIAN_AFTER,
) -> DataFrame:
    """The moving median restarted every UTC day; frames never cross a day.

    A day of one unit is bounded by its logger rate, so its rows are put in order
    where they are smoothed and need not be numbered first.
    """
    fields = [StructField(f.name, DoubleType() if f.name in channels else f.dataType) for f in df.schema]

    def smooth(table: pa.Table) -> pa.Table:
        table, medians = _ordered_medians(table, channels, order, before, after)
        return _with_medians(table, channels, medians)

    return df.groupBy(*by, utc_date(order[0]).alias("_median_day")).applyInArrow(smooth, StructType(fields))
