"""Identify the language of texts with a convolutional network over bytes.

Bytes are embedded, filters of several widths slide over fixed-length windows,
each filter keeps its maximum, and a softmax layer names the language.  The
network is trained in NumPy on windows of labelled documents, a bounded number
per language, and applied to every window of every text; a text's prediction is
the average over its windows, weighted by their length.

Null texts and texts without a letter are ``und`` with score 0, as are all texts
when there is nothing to learn from.  Case is ignored.  Repeated rows each get
the same prediction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesignal.llm.tables import fold, fraction_of, read

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
ROWS_PER_LANGUAGE = 1000
UNKNOWN = "und"
_BATCH = 256
_LETTER = regex.compile(r"\p{L}")


@dataclass
class ByteNetwork:
    """Weights for all widths in one matrix; a short filter ends in zeros."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Patches, filter maxima and their places for a batch of byte windows."""
        widest = max(WIDTHS)
        embedded = self.embedding[windows]
        places = windows.shape[1] - widest + 1
        patches = np.concatenate([embedded[:, i : i + places] for i in range(widest)], axis=2)
        maps = patches.reshape(-1, patches.shape[2]) @ self.filters
        maps = maps.reshape(len(windows), places, -1)
        return patches, maps.max(axis=1) + self.bias, maps

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        _, top, _ = self.pooled(windows)
        return softmax(np.maximum(top, 0) @ self.output + self.output_bias)


def softmax(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)


def byte_windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a text and their lengths.  Neighbours share enough bytes
    that no filter misses a place; the last one is padded with zeros."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8)
    step = WINDOW - max(WIDTHS) + 1
    count = max(1, -(-(len(data) - max(WIDTHS) + 1) // step))
    padded = np.zeros((count - 1) * step + WINDOW, dtype=np.uint8)
    padded[: len(data)] = data[: len(padded)]
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::step]
    return windows, np.minimum(WINDOW, len(data) - np.arange(count) * step)


def train(texts: list[str], labels: list[str], epochs: int = 8, rate: float = 0.01, seed: int = 1) -> ByteNetwork:
    """Fit the network with Adam on the first window of each given piece of text."""
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    data = np.stack([byte_windows(t)[0][0] for t in texts])
    draw = lambda *shape, scale: (random.standard_normal(shape) * scale).astype(np.float32)
    rows, total = max(WIDTHS) * EMBEDDING, FILTERS * len(WIDTHS)
    used = np.zeros((rows, total), dtype=np.float32)
    for i, width in enumerate(WIDTHS):
        used[: width * EMBEDDING, i * FILTERS : (i + 1) * FILTERS] = 1
    net = ByteNetwork(
        languages, draw(256, EMBEDDING, scale=0.5), draw(rows, total, scale=0.3) * used,
        np.zeros(total, dtype=np.float32), draw(total, len(languages), scale=0.1), np.zeros(len(languages), dtype=np.float32),
    )
    weights = [net.embedding, net.filters, net.bias, net.output, net.output_bias]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = random.permutation(len(data))
        for start in range(0, len(order), 64):
            chosen = order[start : start + 64]
            x = data[chosen]
            patches, top, maps = net.pooled(x)
            hidden = np.maximum(top, 0)
            error = softmax(hidden @ net.output + net.output_bias)
            error[np.arange(len(x)), target[chosen]] -= 1
            error /= len(x)
            back = (error @ net.output.T) * (top > 0)
            # Only the place of each filter's maximum passes the error on.
            place = maps.argmax(axis=1)
            peak = patches[np.arange(len(x))[:, None], place]
            to_patch = back[:, :, None] * net.filters.T[None]
            to_bytes = np.zeros_like(net.embedding)
            for i in range(max(WIDTHS)):
                seen = x[np.arange(len(x))[:, None], place + i]
                np.add.at(to_bytes, seen, to_patch[:, :, i * EMBEDDING : (i + 1) * EMBEDDING])
            slopes = [to_bytes, np.einsum("bf,bfp->pf", back, peak) * used, back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for w, slope, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def training_pieces(docs: DataFrame, per_language: int = ROWS_PER_LANGUAGE) -> pd.DataFrame:
    """A window of text from about ``per_language`` documents of each language.

    Documents are chosen, and windows placed in them, by hashes of the
    ``doc_id``; rare languages keep all their documents.
    """
    labelled = docs.where("lang is not null and text is not null")
    share = labelled.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    # As many rows as the network has outputs, so texts need no shuffle by language.
    chosen = labelled.join(F.broadcast(share), "lang").where(fraction_of("doc_id") < F.col("share"))
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int")
    return chosen.select("lang", F.substring("text", place + 1, F.lit(WINDOW)).alias("text"), "doc_id").toPandas()


def _predictor(net: ByteNetwork | None):
    def run(texts: pd.Series) -> pd.DataFrame:
        known = [i for i, t in enumerate(texts) if net and t and _LETTER.search(t)]
        score = np.zeros((len(texts), len(net.languages) if net else 1))
        weight = np.zeros(len(texts))

        def apply(windows: list[np.ndarray], lengths: list[np.ndarray], owners: list[np.ndarray]) -> None:
            owner, length = np.concatenate(owners), np.concatenate(lengths).astype(float)
            data = np.concatenate(windows)
            for start in range(0, len(data), _BATCH):
                cut = slice(start, start + _BATCH)
                np.add.at(score, owner[cut], net.probabilities(data[cut]) * length[cut, None])
            np.add.at(weight, owner, length)

        held: tuple[list, list, list] = ([], [], [])
        for i in known:
            windows, lengths = byte_windows(texts.iloc[i])
            for values, value in zip(held, (windows, lengths, np.full(len(windows), i))):
                values.append(value)
            if sum(map(len, held[2])) >= 4 * _BATCH:
                apply(*held)
                held = ([], [], [])
        if held[0]:
            apply(*held)
        names, best = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        if known:
            share = score[known] / weight[known, None]
            names[known] = np.array(net.languages, dtype=object)[share.argmax(axis=1)]
            best[known] = share.max(axis=1)
        return pd.DataFrame({"lang_pred": names, "score": np.minimum(best, 1.0)})

    return F.pandas_udf(run, "lang_pred string, score double")


def identify_language(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score``, learned from ``training``."""
    pieces = training_pieces(training).sort_values(["lang", "doc_id"])
    net = train(pieces["text"].tolist(), pieces["lang"].tolist()) if len(pieces) else None
    others = [name for name in docs.columns if name not in ("lang_pred", "score")]
    found = docs.select(F.struct(*others).alias("document"), _predictor(net)("text").alias("found"))
    return found.select("document.*", "found.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a quarter is held out of training."""
    docs = read(spark, root, "documents").withColumn("held_out", fold(4) == 2)
    found = identify_language(docs.select("doc_id", "held_out", "text"), docs.where(~F.col("held_out")))
    return found.select("doc_id", "held_out", "lang_pred", "score")
