"""Near words and forms against a comparison of all pairs of words."""

import itertools
import random

import pytest

from homesignal.llm.spelling_variants import letter_runs, near_words, spelling_variants


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[at + (len(a) == len(b)) :] == b[at + 1 :]


def some_words(seed):
    """Random words, edits of them, and many words of the same letters."""
    rng = random.Random(seed)
    found = {"".join(rng.choices("abcdeéß×", k=rng.randint(7, 11))) for _ in range(150)}
    for word in sorted(found):
        at = rng.randrange(len(word))
        found |= {word[:at] + word[at + 1 :], word[:at] + "x" + word[at:], word[:at] + "y" + word[at + 1 :]}
    found |= {"".join(p) + "zzz" for p in itertools.islice(itertools.permutations("aabbc"), 100)}
    return sorted(w for w in found if len(w) >= 7)


@pytest.mark.parametrize("cell_words", [20, 100, 10_000])
def test_near_words_equal_all_pairs(spark, cell_words):
    words = some_words(cell_words)
    counts = {w: 2 + i % 5 for i, w in enumerate(words)}
    got = near_words(spark.createDataFrame(list(counts.items()), "word string, n long"), cell_words).collect()
    want = {(a, b, counts[b]) for a in words for b in words if one_edit(a, b)}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_forms_and_roots(spark):
    texts = {
        "calendar": 400,
        "calender": 40,
        "kalender": 4,
        "Calendar": 1,
        "bathroom": 20,
        "bathrooms": 20,
        "bathrom": 2,
        "singular": 1,
        "short": 50,
        "sÉjours": 3,
        "séjours": 30,
    }
    rows = [(i, " ".join([w] * n), n) for i, (w, n) in enumerate(texts.items())]
    docs = spark.createDataFrame([*rows, (None, None, 0), (98, "", 0), (99, "12 , --", 0)], "doc_id long, text string, n int")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants(docs).collect()}
    assert got == {
        "calendar": (401, 1, None, None, "calendar"),
        "calender": (40, 2, "calendar", 401, "calendar"),
        "kalender": (4, 1, "calender", 40, "calendar"),
        "bathroom": (20, 2, None, None, "bathroom"),
        "bathrooms": (20, 1, None, None, "bathrooms"),
        "bathrom": (2, 1, "bathroom", 20, "bathroom"),
        "sÉjours": (3, 1, "séjours", 30, "séjours"),
        "séjours": (30, 1, None, None, "séjours"),
    }
    assert spelling_variants(docs.limit(0)).collect() == []


def test_equally_frequent_forms_go_by_code_point(spark):
    text = "watermelan " * 2 + "watermelon watermelun " * 20
    got = {r.word: r.form for r in spelling_variants(spark.createDataFrame([(text,)], "text string")).collect()}
    assert got["watermelan"] == "watermelon"


def test_letter_runs():
    assert letter_runs("ÀB-c2D×é Ω\nxY") == ["Àb", "c", "d×é", "xy"]
    assert letter_runs(None) == []
