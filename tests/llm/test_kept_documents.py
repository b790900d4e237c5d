"""Documents that the corpus stages must not lose; all texts are made up for the tests."""

import random

from homesignal.llm.near_duplicates import keep_one_per_class
from homesignal.llm.quality import filter_quality


def test_texts_without_spaces_are_kept(spark):
    rng = random.Random(1)
    letters = {"zh": (0x4E00, 900), "ja": (0x3041, 80), "th": (0x0E01, 40)}
    texts = [(lang, "".join(chr(first + rng.randrange(n)) + "。" * (i % 12 == 11) for i in range(400))) for lang, (first, n) in letters.items()]
    texts += [("short", "只有几个字。"), ("en", " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)))]
    kept = filter_quality(spark.createDataFrame(texts, "lang string, text string")).collect()
    assert {r.lang for r in kept} == {"zh", "ja", "th", "en"} and {tuple(r) for r in kept} < set(texts)


def test_only_the_copy_goes_where_documents_share_a_number(spark):
    rng = random.Random(2)
    story, other, third = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(100)) for _ in range(3))
    rows = [(1, story, "a"), (5, story + " end", "b"), (5, other, "c"), (5, other, "c"), (6, third, "d"), (7, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_digest string")
    kept = keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [rows[0], *rows[3:]]
