"""Group words that differ by one letter with the spelling that is used most.

One inserted or deleted letter changes a word's letter counts by one in one place,
one replaced letter in two places.  Words are therefore kept in k-d trees over
their letter counts, one tree per length; a search for words of the same length or
one letter more visits only boxes that one edit can reach, and compares letter
order there.

The trees have two storeys.  Planes chosen on a bounded sample of each length divide the
words into cells of about ``CELL_WORDS``, so that no task holds all words of a
length; each cell builds the rest of its tree on all of its words.  The sample only
decides how even the cells are.  Words with equal letter counts can't be divided
by planes: a cell with too many of them is dealt into parts, and each search of
the cell goes to every part.

Null and empty texts have no words.  Repeated rows count as often as they occur,
and columns other than ``text`` aren't looked at.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesignal.llm.tables import fraction_of
from homesignal.plans.workspace import materialize

MIN_LETTERS = 7
MIN_COUNT = 2
#: How many times as frequent a near word must be to count as the right form.
DOMINANCE = 10
CELL_WORDS = 30_000
SAMPLE_WORDS = 100_000
LEAF_WORDS = 24
#: Letters are counted in so many classes; letters that share one are told apart by the final comparison.
CLASSES = 96
#: Bounds of a task's working memory: words searched for together, and pairs of words compared together.
ASKED_AT_ONCE = 1 << 13
COMPARED_AT_ONCE = 1 << 20
RUN = re.compile("[a-zÀ-ÿ]+")

#: A plane (class, limit, words up to the limit, words above it), or what lies in a leaf.
Tree = tuple[int, int, "Tree", "Tree"] | np.ndarray | int


def letter_runs(text: str | None) -> list[str]:
    """The longest runs of letters, with A to Z lower-cased."""
    return RUN.findall((text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))


def letter_counts(words: Sequence[str]) -> np.ndarray:
    """How often each class of letters occurs in each word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(row * CLASSES + codes % CLASSES, minlength=len(words) * CLASSES).reshape(-1, CLASSES).astype(np.int32)


def letters(words: Sequence[str]) -> np.ndarray:
    """The code points of words of one length, a column each."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.ascontiguousarray(codes.reshape(len(words), -1).T)


def fairest_plane(counts: np.ndarray) -> tuple[int, int] | None:
    """The class and limit that divide the words most evenly; None if all counts are equal."""
    middle = np.partition(counts, len(counts) // 2, axis=0)[len(counts) // 2]
    limits = np.stack([middle - 1, middle])
    above = np.stack([(counts > limit).mean(axis=0) for limit in limits])
    side, letter = np.unravel_index(np.argmin(np.abs(above - 0.5)), above.shape)
    return (int(letter), int(limits[side, letter])) if 0 < above[side, letter] < 1 else None


def build(counts: np.ndarray, members: np.ndarray, leaf_words: int) -> Tree:
    """A k-d tree whose leaves hold at most ``leaf_words`` members, unless their letter counts are equal."""
    plane = fairest_plane(counts[members]) if len(members) > leaf_words else None
    if plane is None:
        return members
    above = counts[members, plane[0]] > plane[1]
    return *plane, build(counts, members[~above], leaf_words), build(counts, members[above], leaf_words)


class Box:
    """Bounds of each class of letters, and how many letters lie between words and them."""

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.low, self.high = low, high

    @classmethod
    def around(cls, counts: np.ndarray) -> Box:
        return cls(counts.min(axis=0), counts.max(axis=0))

    def missing(self, counts: np.ndarray) -> np.ndarray:
        return np.maximum(self.low - counts, 0).sum(axis=1)

    def extra(self, counts: np.ndarray) -> np.ndarray:
        return np.maximum(counts - self.high, 0).sum(axis=1)


def reached(tree: Tree, box: Box, counts: np.ndarray, gained: int, lost: int) -> Iterator[tuple[Tree, np.ndarray]]:
    """Each leaf, with the rows of ``counts`` from which at most so many gained and lost letters lead into its box.

    ``box`` holds everything in the tree.
    """
    columns = np.ascontiguousarray(counts.T)
    gain, loss = box.missing(counts), box.extra(counts)
    rows = np.flatnonzero((gain <= gained) & (loss <= lost))
    waiting = [(tree, rows, gain[rows], loss[rows], {}, {})]
    while waiting:
        node, rows, gain, loss, low, high = waiting.pop()
        if not len(rows):
            continue
        if not isinstance(node, tuple):
            yield node, rows
            continue
        letter, limit, left, right = node
        has = columns[letter][rows]
        # What the box asked for in this class before is part of the sums already.
        more = gain + np.maximum(limit + 1 - has, 0) - np.maximum(low.get(letter, box.low[letter]) - has, 0)
        less = loss + np.maximum(has - limit, 0) - np.maximum(has - high.get(letter, box.high[letter]), 0)
        to_left, to_right = less <= lost, more <= gained
        waiting.append((left, rows[to_left], gain[to_left], less[to_left], low, high | {letter: limit}))
        waiting.append((right, rows[to_right], more[to_right], loss[to_right], low | {letter: limit + 1}, high))


def replaced(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each pair of words of one length, whether exactly one letter differs.

    Both arrays hold a row per place in the word.
    """
    differing = np.zeros((words.shape[1], others.shape[1]), dtype=np.int32)
    for letter, other in zip(words, others):
        differing += letter[:, None] != other
    return differing == 1


def inserted(words: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """For each pair, whether one letter put into the word gives the longer one."""
    shared = np.zeros((words.shape[1], longer.shape[1]), dtype=np.int32)
    for begin, others in ((words, longer), (words[::-1], longer[::-1])):
        equal = np.ones(shared.shape, dtype=bool)
        for letter, other in zip(begin, others):
            equal &= letter[:, None] == other
            shared += equal
    return shared >= len(words)


def near_pairs(words: Sequence[str], asking: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words and of asking words that are one edit apart.

    The words have one length, the asking ones all the same or all one letter less.
    """
    if not len(words) or not len(asking):
        return
    counts, indexed = letter_counts(words), letters(words)
    tree, box = build(counts, np.arange(len(words)), LEAF_WORDS), Box.around(counts)
    same = len(words[0]) == len(asking[0])
    for first in range(0, len(asking), ASKED_AT_ONCE):
        part = asking[first : first + ASKED_AT_ONCE]
        asked = letters(part)
        for members, rows in reached(tree, box, letter_counts(part), 1, int(same)):
            step = max(1, COMPARED_AT_ONCE // len(members))
            for some in (rows[i : i + step] for i in range(0, len(rows), step)):
                near = (replaced if same else inserted)(asked[:, some], indexed[:, members])
                row, member = np.nonzero(near)
                yield members[member], first + some[row]


# ---------------------------------------------------------------- words of a corpus


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Every word of at least so many letters and occurrences, with its number of occurrences ``n``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch["text"].to_pylist():
                found.update([run for run in letter_runs(text) if len(run) >= min_letters])
            columns = [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n"])

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def cell_planes(words: DataFrame, cell_words: int, sample_words: int = SAMPLE_WORDS) -> dict[int, Tree]:
    """For each word length with more than one cell of words, a tree that leads to the number of a cell.

    The planes are chosen on about ``sample_words`` words in all.
    """
    length = F.length("word")
    sizes = words.groupBy(length.alias("length")).count().where(F.col("count") > cell_words).collect()
    if not sizes:
        return {}
    share = min(1.0, sample_words / sum(row["count"] for row in sizes))
    drawn = words.where(length.isin([row["length"] for row in sizes])).where(fraction_of("word") < share)
    by_length: dict[int, list[str]] = {}
    for row in drawn.select("word").collect():
        by_length.setdefault(len(row["word"]), []).append(row["word"])

    def numbered(tree: Tree, numbers: Iterator[int]) -> Tree:
        if not isinstance(tree, tuple):
            return next(numbers)
        return *tree[:2], numbered(tree[2], numbers), numbered(tree[3], numbers)

    leaf_words = max(1, int(cell_words * share))
    trees = {size: build(letter_counts(sample), np.arange(len(sample)), leaf_words) for size, sample in by_length.items()}
    return {size: numbered(tree, count()) for size, tree in trees.items()}


def _cells(planes: dict[int, Tree], searches: list[tuple[int, int, int]]):
    """Copies each word to the cells that its searches reach: letters more than it has, letters gained, letters lost."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anywhere = Box(np.zeros(CLASSES, dtype=np.int64), np.full(CLASSES, np.iinfo(np.int32).max))
        for batch in batches:
            for size, words in batch.groupby(batch["word"].str.len()):
                for longer, gained, lost in searches:
                    tree = planes.get(size + longer, 0)
                    for cell, rows in reached(tree, anywhere, letter_counts(words["word"].tolist()), gained, lost):
                        yield words.iloc[rows][["word", "n"]].assign(length=size + longer, cell=cell)

    return spread


CELL = "word string, n long, length int, cell int"


def _near_in_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """Both directions of each pair of near words that meet in the cell."""
    indexed, asking = cell[~cell["asks"]], cell[cell["asks"]]
    found = []
    if len(indexed):
        size = int(cell["length"].iloc[0])
        own = asking["word"].str.len() == size
        for searched, both in ((asking[own], False), (asking[~own], True)):
            pairs = list(near_pairs(indexed["word"].tolist(), searched["word"].tolist()))
            if pairs:
                left, right = (np.concatenate(places) for places in zip(*pairs))
                a, b = searched.iloc[right], indexed.iloc[left]
                for one, other in ((a, b), (b, a))[: 1 + both]:
                    found.append(pd.DataFrame({"word": one["word"].array, "near": other["word"].array, "near_n": other["n"].array}))
    return pd.concat(found) if found else pd.DataFrame(columns=["word", "near", "near_n"])


def near_words(words: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """Every pair of words that are one edit apart, in both directions, with the other word's count.

    ``words`` has distinct words and their counts ``n``.
    """
    planes = cell_planes(words, cell_words)
    placed = materialize(words.mapInPandas(_cells(planes, [(0, 0, 0)]), CELL), "word-cells")
    asking = placed.select("word", "n").mapInPandas(_cells(planes, [(0, 1, 1), (1, 1, 0)]), CELL)
    crowded = placed.groupBy("length", "cell").count().where(F.col("count") > 2 * cell_words)
    crowded = crowded.select("length", "cell", F.ceil(F.col("count") / cell_words).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    part = F.when(F.col("asks"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.pmod(F.xxhash64("word"), parts).cast("int")))
    both = placed.withColumn("asks", F.lit(False)).unionByName(asking.withColumn("asks", F.lit(True)))
    dealt = both.join(crowded, ["length", "cell"], "left").withColumn("part", F.explode(part)).drop("parts")
    return dealt.groupBy("length", "cell", "part").applyInPandas(_near_in_cell, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """Where the way from each word over its form, that word's form and so on ends, as ``root``.

    Counts grow with each step, so no way is longer than the logarithm of the largest.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    onward = forms.select(F.col("word").alias("root"), F.col("form").alias("next"))
    while not roots.join(onward, "root", "left_semi").isEmpty():
        roots = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return roots


def spelling_variants(docs: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """Each word of the texts with its likely right form.

    ``n_near`` counts the words one edit away.  The most frequent of them, the
    first in code-point order among equals, is the ``form`` if it occurs at least
    ten times as often; ``root`` is where the forms lead in the end, or the word.
    """
    words = materialize(word_counts(docs), "words")
    near = near_words(words, cell_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    )
    better = -F.col("best.less") >= DOMINANCE * F.col("n")
    named = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(better, F.col("best.form")).alias("form"),
        F.when(better, -F.col("best.less")).alias("form_n"),
    )
    named = materialize(named, "word-forms")
    roots = last_forms(named.where("form is not null").select("word", "form"))
    return named.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
