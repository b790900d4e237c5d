"""Find passages of a text that repeat word for word with a fixed period.

A *run* is a longest possible stretch of words in which words a period apart are
equal, the period being the smallest one; it counts if it holds its period at
least three times and has at least 24 words.  Texts that got stuck in a loop,
padded listings and pasted boilerplate show up as runs.

The search is exact and needs no comparison of all pairs of places.  Blocks of
8, 16, 32, ... words are looked up in the text's own suffix array: a wavelet tree
over it answers where a block occurs next after a given place.  A run with a
period between one and two block lengths holds an aligned block together with
its copy one period later, so the occurrences in the neighbouring window give
its period; where they form a progression, the ends of the progression's own
repetition do.  Every candidate is then extended to both sides and measured.

Null texts count as empty; texts without words have no runs.  Repeated rows are
searched alike, and other columns aren't looked at.  The memory of a task grows
with its longest text, by about 200 bytes a word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MIN_WORDS = 24
MIN_REPEATS = 3
#: Blocks of 2 ** 3 words lie in every run of 24 words together with a copy.
FIRST_LEVEL = 3
BATCH_WORDS = 1 << 16
RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def block_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """For each block length 1, 2, 4, ... the number of smaller blocks, for every start.

    Equal blocks have equal ranks.  The last level has no equal ones, which makes
    it the inverse of the suffix array.  Only starts that are still tied are
    sorted again, so texts without long repeats take few passes.
    """
    size = len(symbols)
    occurrences = np.bincount(symbols)
    rank = (np.cumsum(occurrences) - occurrences)[symbols].astype(np.int64)
    tied = np.flatnonzero(occurrences[symbols] > 1)
    levels, width = [rank], 1
    while len(tied):
        after = tied + width
        following = np.where(after < size, rank[np.minimum(after, size - 1)] + 1, 0)
        order = np.argsort(rank[tied] * (size + 1) + following, kind="stable")
        tied, following = tied[order], following[order]
        group = rank[tied]
        opens = np.r_[True, group[1:] != group[:-1]]
        differs = opens | np.r_[True, following[1:] != following[:-1]]
        place = np.arange(len(tied))
        begins = np.maximum.accumulate(np.where(opens, place, 0))
        first_equal = np.maximum.accumulate(np.where(differs, place, 0))
        rank = rank.copy()
        rank[tied] = group + first_equal - begins
        alone = differs & np.r_[differs[1:], True]
        tied, width = tied[~alone], 2 * width
        levels.append(rank)
    return levels


class WaveletTree:
    """Order statistics of any slice of a permutation, level by level from the highest bit."""

    def __init__(self, values: np.ndarray):
        self.bits = max(int(len(values) - 1).bit_length(), 1)
        self.zeros_before: list[np.ndarray] = []
        for bit in reversed(range(self.bits)):
            zero = (values >> bit & 1) == 0
            self.zeros_before.append(np.r_[0, np.cumsum(zero)])
            values = np.concatenate([values[zero], values[~zero]])

    def smaller(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values of each slice [low, high) are below its limit."""
        found, whole = np.zeros(len(low), dtype=np.int64), high - low
        for before, bit in zip(self.zeros_before, reversed(range(self.bits))):
            left, right = before[low], before[high]
            ones = (limit >> bit & 1) == 1
            found += np.where(ones, right - left, 0)
            low = np.where(ones, low - left + before[-1], left)
            high = np.where(ones, high - right + before[-1], right)
        return np.where(limit >> self.bits > 0, whole, found)

    def select(self, low: np.ndarray, high: np.ndarray, nth: np.ndarray) -> np.ndarray:
        """The nth smallest value of each slice, from 0."""
        value = np.zeros(len(low), dtype=np.int64)
        for before, bit in zip(self.zeros_before, reversed(range(self.bits))):
            left, right = before[low], before[high]
            ones = nth >= right - left
            nth = np.where(ones, nth - (right - left), nth)
            value |= ones.astype(np.int64) << bit
            low = np.where(ones, low - left + before[-1], left)
            high = np.where(ones, high - right + before[-1], right)
        return value

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value of each slice that is at least ``least``; a huge number if there is none."""
        below = self.smaller(low, high, least)
        exists = below < high - low
        found = np.full(len(low), np.iinfo(np.int64).max >> 1)
        found[exists] = self.select(low[exists], high[exists], below[exists])
        return found


def common_after(levels: Sequence[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from a on equal those from b on."""
    size, start = len(levels[0]), a
    for level in reversed(range(len(levels))):
        inside = (a < size) & (b < size)
        equal = inside & (levels[level][np.where(inside, a, 0)] == levels[level][np.where(inside, b, 0)])
        step = np.where(equal, 1 << level, 0)
        a, b = a + step, b + step
    return a - start


def common_before(levels: Sequence[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols before a equal those before b."""
    end = a
    for level in reversed(range(len(levels))):
        width = 1 << level
        inside = (a >= width) & (b >= width)
        equal = inside & (levels[level][np.where(inside, a - width, 0)] == levels[level][np.where(inside, b - width, 0)])
        step = np.where(equal, width, 0)
        a, b = a - step, b - step
    return end - a


def _stretch(levels: Sequence[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First symbol and end of the longest stretch around ``at`` that repeats with the period."""
    return at - common_before(levels, at, at + period), at + period + common_after(levels, at, at + period)


def candidates(levels: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods that include every run's, each from the occurrences of a block."""
    size = len(levels[0])
    suffixes = np.empty(size, dtype=np.int64)
    suffixes[levels[-1]] = np.arange(size)
    tree = WaveletTree(suffixes)
    places, periods = [], []

    def note(at: np.ndarray, period: np.ndarray, sound: np.ndarray) -> None:
        places.append(at[sound])
        periods.append(period[sound])

    for level in range(FIRST_LEVEL, len(levels) - 1):
        width, rank = 1 << level, levels[level]
        block = np.arange(0, size, width)
        low = rank[block]
        high = low + np.bincount(rank)[low]
        block, low, high = (part[high - low > 1] for part in (block, low, high))
        if level == FIRST_LEVEL:
            period = tree.successor(low, high, block + 1) - block
            note(block, period, period < width)
        first = tree.successor(low, high, block + width)
        near = first < block + 2 * width
        block, low, high, first = block[near], low[near], high[near], first[near]
        note(block, first - block, first > block)
        second = tree.successor(low, high, first + 1)
        several = second < block + 2 * width
        block, first, second = block[several], first[several], second[several]
        note(block, second - block, second > block)
        # Overlapping occurrences repeat with their distance; a run moves the ends of that repetition by its period.
        begin, end = _stretch(levels, block, second - first)
        next_begin, next_end = _stretch(levels, first, second - first)
        note(block, next_begin - begin, next_begin > begin)
        note(block, next_end - end, next_end > end)
    return np.concatenate(places or [suffixes[:0]]), np.concatenate(periods or [suffixes[:0]])


def runs_of(symbols: np.ndarray) -> np.ndarray:
    """The runs in a series of symbols as rows of start, length and period, in order."""
    none = np.empty((0, 3), dtype=np.int64)
    if len(symbols) < MIN_WORDS:
        return none
    levels = block_ranks(symbols)
    if len(levels) <= FIRST_LEVEL + 1:
        return none
    at, period = candidates(levels)
    inside = at + period < len(symbols)
    at, period = at[inside], period[inside]
    begin, end = _stretch(levels, at, period)
    length = end - begin
    whole = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
    found = np.stack([begin, length, period], axis=1)[whole]
    found = found[np.lexsort(found.T[::-1])]
    # A stretch that repeats with a period does so with its multiples, too: the smallest comes first.
    return found[np.r_[True, (found[1:, :2] != found[:-1, :2]).any(axis=1)]] if len(found) else none


def texts_runs(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Runs and words of each text.

    Short texts are searched together: no word of one text equals a word of
    another, so no run crosses from one to the next.
    """
    number, symbols, waiting = count(), [], []

    def searched() -> Iterator[tuple[np.ndarray, list[str]]]:
        found = runs_of(np.array(symbols, dtype=np.int64))
        start = 0
        for words in waiting:
            a, b = np.searchsorted(found[:, 0], [start, start + len(words)])
            yield found[a:b] - [start, 0, 0], words
            start += len(words)

    for text in texts:
        words = WORD.findall(text or "")
        if waiting and len(symbols) + len(words) > BATCH_WORDS:
            yield from searched()
            number, symbols, waiting = count(), [], []
        symbols.extend(map(defaultdict(number.__next__).__getitem__, words))
        waiting.append(words)
    yield from searched()


def without_repeats(words: list[str], runs: np.ndarray) -> str:
    """The words outside all runs and the first period of each, joined by spaces."""
    if not len(runs):
        return " ".join(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return " ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs, collapsed = [], []
        for found, words in texts_runs(batch["text"].to_pylist()):
            runs.append([dict(zip(RUN.fieldNames(), run)) for run in found.tolist()])
            collapsed.append(without_repeats(words, found))
        arrays = [batch["doc_id"], pa.array(runs, to_arrow_type(ArrayType(RUN))), pa.array(collapsed, pa.string())]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Each document's runs, by start and period, and its text with each run cut to one period.

    Starts and lengths count words from 0.
    """
    docs = docs.select("doc_id", "text")
    schema = StructType([docs.schema["doc_id"], StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])
    return docs.mapInArrow(_search, schema)


def most_repeated(runs: Column) -> Column:
    """The run that holds its period most often, the first of equal ones; null without runs."""

    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.reduce(runs, F.get(runs, F.lit(0)), better)


def run_report(found: DataFrame) -> DataFrame:
    """One line per document: number of runs, the most repeated one, and digests of runs and collapsed text.

    The first digest covers one ``start,length,period`` line per run.  Equal
    digests of the collapsed text mark documents that differ only in how often
    a passage repeats.
    """
    best = F.col("best")
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    listed = F.array_join(F.transform("runs", line), "")
    return found.withColumn("best", most_repeated(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[best[c].alias(c) for c in ("start", "length", "period")],
        F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
