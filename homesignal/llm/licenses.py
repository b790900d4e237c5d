"""Recognise licence notices with a positional index of rare licence words.

The index lists where the rarest words of each template, those with the highest
inverse document frequency, stand in it.  Each occurrence in a text proposes an
offset between text and template, and offsets that two rare words agree on are
alignments.  A template is reported if enough of its words and its mandatory key
phrase stand at the aligned place.  So many words of each template are indexed
that no such place lacks two of them, whatever else the text holds.

Words are runs of letters, digits and characters beyond ASCII, A to Z in lower
case.  Null and empty texts have no words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesignal.llm.shingles import texts_words
from homesignal.llm.tables import read

#: Phrases that count wherever they stand, and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


class Template(NamedTuple):
    label: str
    notice: str
    key_phrase: str


#: Wording of common licence notices, and the part that must be there.
TEMPLATES = (
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge to any person"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    Template("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("cc0", "dedicated to the public domain under cc0 1 0 universal", "cc0 1 0"),
)
MIN_SHARE = 0.6
VOTES = 2

_SEPARATORS = np.ones(256, dtype=bool)
_SEPARATORS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_LOWER = bytes(range(0x41)) + bytes(range(0x61, 0x7B)) + bytes(range(0x5B, 0x100))


def _hash(text: str) -> np.ndarray:
    return next(texts_words([text], _SEPARATORS, _LOWER))


def _vocabulary() -> np.ndarray:
    return np.unique(np.concatenate([_hash(t.notice) for t in TEMPLATES] + [_hash(p) for p in BASE_PHRASES]))


def _licence_words(texts: pd.Series, vocabulary: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number of words, and place and vocabulary entry of the licence words."""
    for found in texts_words(texts.tolist(), _SEPARATORS, _LOWER):
        entry = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
        place = np.flatnonzero(vocabulary[entry] == found)
        yield len(found), place, entry[place]


def word_rarity(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of each licence word over all documents."""
    vocabulary = _vocabulary()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros(len(vocabulary), dtype=np.int64), 0
        for batch in batches:
            for _, _, entries in _licence_words(batch["text"], vocabulary):
                total[np.unique(entries)] += 1
            rows += len(batch)
        yield pd.DataFrame({"entry": np.arange(-1, len(total)), "n": [rows, *total]})

    counts = docs.select("text").mapInPandas(count, "entry int, n long").groupBy("entry").agg(F.sum("n").alias("n"))
    found = {row["entry"]: row["n"] for row in counts.collect()}
    return np.array([math.log((1 + found.get(-1, 0)) / (1 + found.get(i, 0))) for i in range(len(vocabulary))])


def _phrase_starts(place: np.ndarray, entry: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the phrase's words stand one after the other."""
    n = len(place) - len(phrase) + 1
    if n <= 0:
        return place[:0]
    here = place[len(phrase) - 1 :] - place[:n] == len(phrase) - 1
    for i, word in enumerate(phrase):
        here &= entry[i : i + n] == word
    return place[:n][here]


def _rarest(notice: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The template's rarest words: as many as may be out of place, and the votes."""
    present = np.unique(notice)
    out_of_place = len(notice) - math.ceil(MIN_SHARE * len(notice) - 1e-9)
    return present[np.argsort(-rarity[present], kind="stable")[: out_of_place + VOTES]]


def _scanner(rarity: np.ndarray):
    vocabulary = _vocabulary()
    entries = lambda text: np.searchsorted(vocabulary, _hash(text))
    base = [(entries(phrase), label) for phrase, label in BASE_PHRASES.items()]
    notices = [entries(t.notice) for t in TEMPLATES]
    keys = [entries(t.key_phrase) for t in TEMPLATES]
    key_at = [int(_phrase_starts(np.arange(len(n)), n, k)[0]) for n, k in zip(notices, keys)]
    # Postings of the rare words, sorted by word: template and position.
    places = [np.flatnonzero(np.isin(n, _rarest(n, rarity))) for n in notices]
    word = np.concatenate([n[at] for n, at in zip(notices, places)])
    order = np.argsort(word, kind="stable")
    template = np.repeat(np.arange(len(notices)), [len(at) for at in places])[order]
    position = np.concatenate(places)[order]
    word = word[order]

    def match(place: np.ndarray, entry: np.ndarray) -> dict[str, float]:
        """Labels of the aligned templates with the share of their words in place."""
        low, high = np.searchsorted(word, entry), np.searchsorted(word, entry, side="right")
        length = high - low
        posting = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length) + np.repeat(low, length)
        offset = np.repeat(place, length) - position[posting]
        pairs, votes = np.unique(np.stack([template[posting], offset]), axis=1, return_counts=True)
        found: dict[str, float] = {}
        for t, shift in pairs[:, votes >= VOTES].T.tolist():
            at = np.searchsorted(place, shift + np.arange(len(notices[t])))
            at = np.minimum(at, len(place) - 1)
            equal = (place[at] == shift + np.arange(len(notices[t]))) & (entry[at] == notices[t])
            if equal.mean() >= MIN_SHARE and equal[key_at[t] : key_at[t] + len(keys[t])].all():
                label = TEMPLATES[t].label
                found[label] = max(found.get(label, 0.0), float(equal.mean()))
        return found

    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for n_words, place, entry in _licence_words(texts, vocabulary):
            starts = [(_phrase_starts(place, entry, phrase), label) for phrase, label in base]
            stands = np.concatenate([s for s, _ in starts])
            labels = {label for s, label in starts if len(s)}
            matched = match(place, entry) if len(place) > 1 else {}
            first, last = (int(stands.min()), int(stands.max())) if len(stands) else (None, None)
            score = 1.0 if labels else max(matched.values(), default=0.0)
            rows.append((n_words, len(stands), first, last, ",".join(sorted(labels)), ",".join(sorted(labels | set(matched))), score))
        frame = pd.DataFrame(rows, columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
        return frame.astype({"first_word": "Int64", "last_word": "Int64"})

    return F.pandas_udf(
        scan, "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and recognised notices of each document."""
    return docs.select("doc_id", _scanner(word_rarity(docs))("text").alias("s")).select("doc_id", "s.*")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document."""
    return scan_licenses(read(spark, root, "documents"))
