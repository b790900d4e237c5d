"""Periodic runs against a search that tries every period."""

import random

import numpy as np
import pytest

from homesignal.llm.periodic_runs import WORD, WaveletTree, periodic_runs, run_report, texts_runs


def runs_by_trial(words):
    """All runs of at least 24 words and three periods, trying each period from the smallest."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted([(s, n, p) for (s, n), p in found.items()], key=lambda r: (r[0], r[2]))


def looping_text(rng):
    """Words that repeat with nested periods, broken here and there."""
    words = []
    for _ in range(rng.randint(0, 4)):
        unit = rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(1, 20))
        if rng.random() < 0.5:
            unit = (unit[:4] * 6)[: rng.randint(3, 24)] + unit[:2]
        words += (unit * 12)[: rng.randint(1, 6 * len(unit))] + rng.choices("abcd", k=rng.randint(0, 2))
    return " ".join(words)


@pytest.mark.parametrize("seed", range(3))
def test_runs_equal_trial_of_every_period(seed):
    rng = random.Random(seed)
    texts = [looping_text(rng) for _ in range(1500)]
    for text, (runs, words) in zip(texts, texts_runs(texts), strict=True):
        assert words == text.split()
        assert [tuple(r) for r in runs.tolist()] == runs_by_trial(words), text


@pytest.mark.parametrize("size", [1, 2, 3, 16, 37, 64])
def test_successor_in_every_slice(size):
    values = np.random.default_rng(size).permutation(size)
    low, high, least = (part.ravel() for part in np.meshgrid(*[np.arange(size + 1)] * 3))
    low, high, least = (part[low < high] for part in (low, high, least))
    for a, b, x, found in zip(low, high, least, WaveletTree(values).successor(low, high, least)):
        assert found == min([v for v in values[a:b] if v >= x], default=found) and (found < size or max(values[a:b]) < x)


def test_long_text_with_one_run():
    (runs, _), = texts_runs(["start " + "a b c " * 100_000 + "end"])
    assert runs.tolist() == [[1, 300_000, 3]]


LOOP = "one two three four " * 7
ODD = [(1, LOOP + "end"), (1, LOOP + "end"), (2, None), (3, ""), (4, " \t\n"), (5, "w " * 23), (6, "w\tw\n" * 12), (None, "x y z " * 30), (7, LOOP + "x " + "w " * 40)]


def test_documents_with_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, 0, "s") for i, t in ODD], "doc_id long, text string, start int, runs string")
    found = periodic_runs(docs).collect()
    assert len(found) == len(ODD)
    for (doc_id, text), row in zip(ODD, sorted(found, key=lambda r: [i for i, _ in ODD].index(r.doc_id))):
        assert row.doc_id == doc_id
        assert [tuple(r) for r in row.runs] == runs_by_trial(WORD.findall(text or ""))
    collapsed = {r.doc_id: r.collapsed for r in found}
    assert collapsed[1] == "one two three four end" and collapsed[7] == "one two three four x w"
    assert collapsed[2] == collapsed[3] == collapsed[4] == "" and collapsed[None] == "x y z"
    best = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_report(periodic_runs(docs)).collect()}
    assert best[1] == (1, 0, 28, 4, 7000) and best[7] == (2, 29, 40, 1, 40000) and best[5] == (0, None, None, None, None)
    assert run_report(periodic_runs(docs.limit(0))).collect() == []
