"""Score toxicity after undoing disguised spelling.

Insults are often written with digits for letters, stretched or spaced out.
Such passages are taken as the output of a noisy channel: a sign may stand for a
letter or for itself, a run of equal letters may have been shorter, and a gap between
single letters may be none.  Every such change has its cost, and a Viterbi search picks
the reading that is likeliest together with a character trigram model of the whole
corpus.  The restored text is then scored by five-byte pieces that labelled toxic
documents have and labelled clean ones lack, so that inflected insults count as well.

The language model has no labels and reads all documents.  The score learns from
a bounded number of labelled documents per class, which also decide how rare a piece
may be.  Null and empty texts, and all texts if one class has no labelled document,
get the score of a text without any toxic piece.  Repeated rows get equal scores.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesignal.llm.tables import fold, fraction_of, read
from homesignal.plans.workspace import materialize

PIECE = 5
ROWS_PER_CLASS = 4000
MIN_DOCUMENTS = 3
#: How rare a piece may be in toxic documents; the labelled documents choose one.
MIN_SHARES = (0.001, 0.003, 0.01, 0.03, 0.1)
MIN_ODDS = 2.0

#: Letters that a sign often stands for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Log probabilities of a sign for a letter, of each letter that stretches a run, and of a true word break between single letters.
SWAPPED, STRETCHED, BREAK = -2.0, -4.0, -3.0
_SIGNS = re.escape("".join(STANDS_FOR))
_SINGLE = rf"(?:[^\W_]|[{_SIGNS}])"
_DISGUISED = re.compile(
    rf"(?P<spaced>(?<!\w){_SINGLE}(?:[ ._*-]{{1,3}}{_SINGLE}){{2,}}(?!\w))|(?<!\S)(?=\S*?(?:[{_SIGNS}]|([a-z])\2\2))\S+"
)
_RUN = re.compile(r"[ ._*-]+|(.)\1*", re.S)
#: Longer passages seldom repeat and would fill the memory for known ones.
LONGEST_KNOWN = 64
_EDGE = " .,;:!?\"'()[]{}#*%&<>-_"
#: Base letters of the accented ones in Latin-1, from 0xE0 on; a blank is no letter.
_ACCENTED = "aaaaaaaceeeeiiiidnooooo ouuuuypy"


CODES = 28
PAIRS = CODES**2


def _letter_codes() -> np.ndarray:
    """From a Latin-1 byte to 1..26 for its letter, 27 for digits and signs like letters, or 0."""
    codes = np.zeros(256, dtype=np.int64)
    for byte in range(256):
        letter = chr(byte).lower() if byte < 128 else _ACCENTED[byte & 31] if byte >= 192 else " "
        codes[byte] = ord(letter) - 96 if "a" <= letter <= "z" else 27 * (letter in STANDS_FOR or letter in "26")
    return codes


def trigram_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each letter after the two before it, from all texts."""
    codes = _letter_codes()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CODES**3, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                x = codes[np.frombuffer(f"  {text or ''} ".encode("latin-1", "replace"), dtype=np.uint8)]
                total += np.bincount(x[:-2] * PAIRS + x[1:-1] * CODES + x[2:], minlength=CODES**3)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"trigram": seen, "n": total[seen]})

    counts = docs.select("text").mapInPandas(count, "trigram int, n long").groupBy("trigram").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    table = np.full(CODES**3, 0.1)
    table[found["trigram"].to_numpy(dtype=int)] += found["n"].to_numpy(dtype=float)
    table = table.reshape(CODES, CODES, CODES)
    return np.log(table / table.sum(axis=2, keepdims=True))


_CODES = _letter_codes()


def readings(run: str, spaced: bool) -> list[tuple[str, float]]:
    """What a run of equal characters, or a gap, may stand for, with the cost of each."""
    sign, n = run[0], len(run)
    if sign in " ._*-":
        return [("", 0.0), (run, BREAK)] if spaced else [(run, 0.0)]
    found = [(run, 0.0)]
    for letter in STANDS_FOR.get(sign, sign if sign.isalpha() else ""):
        swapped = SWAPPED * (letter != sign)
        if letter != sign and n < 3:
            found.append((letter * n, swapped * n))
        elif n > 2:
            found += [(letter * k, swapped * k + STRETCHED * (n - k)) for k in (1, 2)]
    return found


def coded(run: str, spaced: bool) -> list[tuple[str, float, list[int]]]:
    """The readings of a run with their letter codes."""
    code = lambda text: _CODES[np.frombuffer(text.encode("latin-1", "replace"), dtype=np.uint8)].tolist()
    return [(text, cost, code(text)) for text, cost in readings(run, spaced)]


def decode(passage: str, model: list[float], spaced: bool = False, short_runs: Callable = coded) -> str:
    """The likeliest reading of a passage, its edges of punctuation left out.

    ``model`` holds the log probabilities of trigrams in order.  Gaps may close only
    in passages of single characters (``spaced``).  ``short_runs`` may remember what
    ``coded`` returns.  Passages without letters are
    numbers or decoration and stay as they are.
    """
    core = passage.strip(_EDGE)
    if not any(c.isalpha() for c in core):
        return passage
    # From the last two codes to the score and the reading, as a chain of its parts.
    paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
    done: list[str] = []

    def text_of(chain: tuple | None) -> str:
        parts = []
        while chain:
            chain, part = chain
            parts.append(part)
        return "".join(reversed(parts))

    for match in _RUN.finditer(core):
        grown: dict[int, tuple[float, tuple | None]] = {}
        run = match[0]
        for reading, cost, codes in (short_runs if len(run) < 8 else coded)(run, spaced):
            for state, (score, chain) in paths.items():
                total = score + cost
                for code in codes:
                    place = state * CODES + code
                    total += model[place]
                    state = place % PAIRS
                if state not in grown or total > grown[state][0]:
                    grown[state] = total, (chain, reading)
        paths = grown
        if len(paths) == 1:
            # Whatever follows, this is the best way here.
            [(state, (score, chain))] = paths.items()
            done.append(text_of(chain))
            paths = {state: (score, None)}
    best = max(paths.items(), key=lambda path: path[1][0] + model[path[0] * CODES])
    return "".join(done) + text_of(best[1][1])


def restorer(model: np.ndarray) -> Callable[[str], str]:
    """A function that lowers a text's case and undoes disguised spelling."""
    flat = model.ravel().tolist()
    short_runs = lru_cache(1 << 14)(coded)
    fresh = lambda passage, spaced: decode(passage, flat, spaced, short_runs)
    known = lru_cache(1 << 17)(fresh)

    def restored(match: re.Match) -> str:
        passage, spaced = match[0], match["spaced"] is not None
        return (known if len(passage) <= LONGEST_KNOWN else fresh)(passage, spaced)

    return lambda text: _DISGUISED.sub(restored, text.lower())


def _byte_table() -> bytes:
    """Bytes of letters stay; all others separate words."""
    return bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


_BYTES = _byte_table()


def pieces(text: str) -> np.ndarray:
    """Every run of five bytes of a restored text, as a number, in order."""
    data = np.frombuffer(f" {text} ".encode("utf-8", "replace").translate(_BYTES), dtype=np.uint8)
    value = np.zeros(max(0, len(data) - PIECE + 1), dtype=np.int64)
    for i in range(PIECE):
        value = value << 8 | data[i : i + len(value)]
    return value


@dataclass
class ToxicPieces:
    """Sorted toxic pieces with their weights, and the curve from sum to score."""

    piece: np.ndarray
    weight: np.ndarray
    slope: float = 1.0
    offset: float = -3.0

    def __post_init__(self) -> None:
        self.mask = np.zeros(1 << 16, dtype=bool)
        self.mask[self._slot(self.piece)] = True

    @staticmethod
    def _slot(values: np.ndarray) -> np.ndarray:
        return (values ^ values >> 16 ^ values >> 27) & 0xFFFF

    def total(self, text: str) -> float:
        """The summed weight of the distinct toxic pieces of a restored text."""
        found = pieces(text)
        found = np.unique(found[self.mask[self._slot(found)]])
        return float(self.weight[np.isin(self.piece, found)].sum())

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.total(text) + self.offset, -30, 30))))


def train(docs: DataFrame, labels: DataFrame, model: np.ndarray, per_class: int = ROWS_PER_CLASS) -> ToxicPieces:
    """Learn toxic pieces from the texts of ``docs`` and ``labels`` of (doc_id, toxic).

    About ``per_class`` labels of either class are drawn by ``doc_id`` before any
    text is read, so the sample is small enough to broadcast and texts with very
    many copies can't swell it; equal texts count once.  Half of the texts choose
    the pieces; the other half fit the curve, so that pieces which are toxic by
    chance don't count for more than they tell.
    """
    counts = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    if not counts.get(0) or not counts.get(1):
        return ToxicPieces(np.empty(0, dtype=np.int64), np.empty(0))
    share = F.when(F.col("toxic") == 1, per_class / counts[1]).otherwise(per_class / counts[0])
    drawn = labels.where(fraction_of("doc_id") < share).select("doc_id", "toxic").distinct()
    restored = F.pandas_udf(lambda texts: texts.map(restorer(model)), "string")
    labelled = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")
    chosen = labelled.select("toxic", restored("text").alias("text")).distinct()
    chosen = materialize(chosen.withColumn("fit", fraction_of("text") < 0.5), "labelled")

    listed = F.pandas_udf(lambda texts: texts.map(lambda t: np.unique(pieces(t))), "array<long>")
    half = chosen.where(~F.col("fit"))
    seen = half.select("toxic", F.explode(listed("text")).alias("piece")).groupBy("piece").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    )
    size = {row["toxic"]: row["count"] for row in half.groupBy("toxic").count().collect()}
    odds = F.log((F.col("toxic") + 0.5) / (size.get(1, 0) + 1.0)) - F.log((F.col("clean") + 0.5) / (size.get(0, 0) + 1.0))
    kept = seen.where(F.col("toxic") >= MIN_DOCUMENTS).withColumn("odds", odds).where(F.col("odds") >= MIN_ODDS)
    kept = kept.select("piece", "toxic", "odds").toPandas().sort_values("piece")

    # Long texts hold many rare pieces by chance, so the other half tells how common a piece must be.
    choices = []
    for share in MIN_SHARES:
        common = kept[kept["toxic"] >= share * size.get(1, 0)]
        choices.append(ToxicPieces(common["piece"].to_numpy(dtype=np.int64), common["odds"].to_numpy(dtype=float)))
    totals = F.pandas_udf(lambda texts: texts.map(lambda t: [choice.total(t) for choice in choices]), "array<double>")
    fit = chosen.where("fit").select("toxic", totals("text").alias("totals")).toPandas()
    if fit.empty:
        return choices[-1]
    y = fit["toxic"].to_numpy(dtype=float)
    curves = [fit_curve(x, y) for x in np.minimum(np.stack(fit["totals"].to_list()), 20.0).T]
    loss, slope, offset, best = min((*curve, -i) for i, curve in enumerate(curves))
    return ToxicPieces(choices[-best].piece, choices[-best].weight, slope, offset)


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """The logistic curve from sums ``x`` to labels ``y``: its loss, slope and offset."""
    order = np.lexsort((y, x))
    x, y = x[order], y[order]
    slope, offset = 1.0, -3.0
    for _ in range(2000):
        error = 1 / (1 + np.exp(-(slope * x + offset))) - y
        slope -= 0.05 * ((error * x).mean() + 1e-3 * slope)
        offset -= 0.5 * error.mean()
    slope = max(slope, 0.0)
    return float(np.logaddexp(0, (1 - 2 * y) * (slope * x + offset)).mean()), slope, offset


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1, learned from those with ``labels``."""
    model = trigram_model(docs)
    toxic = train(docs, labels, model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restore = restorer(model)
        for texts in batches:
            yield pd.Series([toxic.score(restore(t or "")) for t in texts], dtype=float)

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.withColumn("score", F.pandas_udf(score, "double")("text"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document; a fifth is held out of training."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    labels = read(spark, root, "labels").where("toxic in (0, 1)").where(fold(5) != 0)
    scored = score_toxicity(docs, labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
