"""Operators on small tables against plain restatements, with odd rows.

All names, numbers, credentials and insults in these texts are made up for the
tests.
"""

import collections
import gzip
import hashlib
import itertools
import os
import re

import numpy as np
import pytest

from homesignal.llm import (
    contamination,
    language,
    licenses,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    token_counts,
    toxicity,
    warc,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = ["w" + str(i * 7919 % 997).translate(str.maketrans("0123456789", "abcdefghij")) for i in range(400)]


def prose(start, length=60):
    return " ".join(PROSE[start : start + length])


ROWS = [
    (1, prose(0)),
    (2, prose(0)),
    (3, prose(0, 58) + " other end"),
    (3, prose(0, 58) + " other end"),
    (4, None),
    (5, ""),
    (6, " \t\n"),
    (7, "two words"),
    (8, "Two words"),
    (9, prose(100, 200) + " " + prose(300, 40) + "\nline again\nline again\n" + prose(100, 30)),
    (10, "a b c d e f g h " * 50),
    (11, prose(300, 40)),
    (None, prose(200, 90)),
]
SCHEMA = "doc_id long, text string, lang string, source string, size int, score string, copies int, key string"


def table(spark, rows=ROWS):
    """Documents with further columns whose names the operators use as well."""
    made = [(i, t, "en" if i and i % 2 else None, None if i == 9 else f"s{(i or 0) % 3}", 1, "x", 9, "k") for i, t in rows]
    return spark.createDataFrame(made, SCHEMA)


def shingle_set(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_links_match_all_pairs(spark):
    got = near_duplicates.link_documents(table(spark)).collect()
    sets = [(i, shingle_set(t)) for i, t in ROWS]
    similar = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    wanted = sorted(((i or 0), sum(similar(s, other) for k, (_, other) in enumerate(sets) if k != n)) for n, (i, s) in enumerate(sets))
    assert sorted(((r.doc_id or 0), r.n_links) for r in got) == wanted
    assert {r.doc_id: r.class_id for r in got}[3] == 1
    assert near_duplicates.link_documents(table(spark, [])).count() == 0


def test_blocks_of_a_large_group_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    rows = [(i, f"{prose(0, 120)} tail{i}") for i in range(40)]
    got = near_duplicates.link_documents(table(spark, rows)).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 39)}


def test_one_document_of_each_class_stays(spark):
    kept = near_duplicates.keep_one_per_class(table(spark))
    assert kept.columns == table(spark).columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 9, 10, 11]


def test_components_follow_long_paths(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 51)], "u long, v long")
    roots = {r.node: r.root for r in near_duplicates.components(edges).collect()}
    assert roots == {**{i: 0 for i in range(1, 21)}, 51: 50}


def test_benchmark_items_are_found_by_containment(spark):
    items = spark.createDataFrame([(1, prose(300, 40)), (2, prose(20, 30) + " changed words at the end of it all ok"), (3, None), (4, "too short")], "item_id int, text string")
    held = {i.item_id: shingle_set(i.text) for i in items.collect() if i.text and len(i.text.split()) >= 5}
    wanted = {(d, i) for d, t in ROWS for i, s in held.items() if len(s & shingle_set(t)) >= 0.8 * len(s)}
    got = contamination.find_items(table(spark), items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == wanted == {(9, 1), (11, 1)}
    assert contamination.remove_contaminated(table(spark), items).count() == len(ROWS) - 2
    assert contamination.find_items(table(spark), items.limit(0)).count() == 0


def test_short_items_are_found_in_quotes_and_markup(spark):
    item = "What is the name of the capital city of France?"
    forms = ['"{}"', "({})", "<b>{}</b>", "**{}**", "\u201c{}\u201d", "[{}](http://a/b)", "\u00ab\u00a0{}\u00a0\u00bb", '{{"q":"{}"}}', "|{}|", "- _{}_,"]
    rows = [(i, f"{prose(0, 30)} {form.format(item)} {prose(50, 30)}") for i, form in enumerate(forms)]
    rows += [(90, f"{prose(0, 9)} solve x-1=3 for all real x"), (91, "so 7 - 4 = 3 holds")]
    items = spark.createDataFrame([(1, item), (2, "Solve x+1=3 for all real x"), (3, "7 - 4 = 3"), (4, "7 + 4 = 3")], "item_id int, text string")
    got = contamination.find_items(table(spark, rows), items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, 1) for i in range(len(forms))} | {(91, 3)}


def test_items_that_share_an_id_are_compared_one_by_one(spark):
    texts = [prose(300, 14), prose(300, 4) + " " + prose(0, 100)]
    items = spark.createDataFrame([(i, t) for i in (1, None) for t in texts], "item_id int, text string")
    got = contamination.find_items(table(spark, [(1, prose(290, 30)), (2, prose(200, 60))]), items).collect()
    assert {(r.doc_id, r.item_id, r.n_shingles, r.containment) for r in got} == {(1, 1, 10, 1.0), (1, None, 10, 1.0)}


def test_quality_counts_match_a_plain_count(spark, tmp_path):
    table(spark).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in quality.document_quality(spark, str(tmp_path)).collect()}
    for doc_id, text in ROWS:
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        row = got[doc_id]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)
        )
    assert got[1].kept and not got[10].kept and got[4].base_failed


def test_rule_order_never_changes_the_verdict(spark):
    docs = table(spark)
    rules = {**quality.LENGTH_RULES, **quality.CONTENT_RULES}
    keep = lambda order: sorted(
        r.text for r in docs.where(quality.passes(quality.F.coalesce("text", quality.F.lit("")), quality.F.size(quality.words(docs.text)), rules, order)).collect()
    )
    assert keep(list(rules)) == keep(list(rules)[::-1]) == sorted(r.text for r in quality.filter_quality(docs).collect())
    assert quality.filter_quality(table(spark, [])).count() == 0


def test_strict_personal_data():
    text = "mail a.b@x.org, at 10.0.0.255 or 10.0.0.256; call +1 (555) 010-2345; card 4111 1111 1111 1111"
    assert [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.strict_spans(text)] == [
        ("email", "a.b@x.org"), ("ip", "10.0.0.255"), ("phone", "+1 (555) 010-2345"), ("card", "4111 1111 1111 1111")
    ]
    assert personal_data.strict_spans("@ a@b @@x.y 1.2.3 " + "9" * 50) == []


def test_personal_data_is_redacted(spark):
    docs = table(spark, [(1, "write to jo@x.org now"), (2, None), (3, "plain text"), (4, 'password = "k3Jd8sKq01pQzz77"')])
    got = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert got == {1: "write to [EMAIL] now", 2: None, 3: "plain text", 4: 'password = "[SECRET]"'}
    assert personal_data.find_personal_data(table(spark, [])).count() == 0


def test_spelled_out_addresses_are_found_in_any_case(spark):
    forms = ["jo (at) example (dot) com", "jo (AT) example (DOT) com", "JO [At] EXAMPLE [Dot] COM"]
    assert len({personal_data.candidates(f"mail {form} now", [])[0] for form in forms}) == 1
    got = personal_data.redact(table(spark, [(i, f"mail {form} now") for i, form in enumerate(forms[1:])])).collect()
    assert {r.text for r in got} == {"mail [EMAIL] now"}


def test_unreliable_labelers_lose_weight():
    votes = np.array([[1, 1, 0], [1, 1, 1], [0, 0, 1], [0, 0, 0]], dtype=bool)
    real = personal_data.estimate_reliability(votes, np.array([400.0, 400.0, 400.0, 400.0]))
    assert real[0] > 0.9 and real[1] > 0.9 and real[2] < 0.1 and real[3] < 0.1


def test_mix_meets_targets_and_limits(spark):
    rows = [(i, f"s{i % 4}" if i % 9 else None, (i * 37) % 300) for i in range(3000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    plan = mixing.plan_mix(sizes, block_rows=100).toPandas()
    again = mixing.plan_mix(sizes.repartition(5), block_rows=100).toPandas()
    assert len(plan) == 3000 and plan["copies"].between(0, 3).all()
    assert plan.sort_values("doc_id")["copies"].tolist() == again.sort_values("doc_id")["copies"].tolist()
    taken = (plan["size"] * plan["copies"]).groupby(plan["source"].fillna("none")).sum()
    target = plan.groupby(plan["source"].fillna("none"))["target"].first()
    assert (abs(taken - target) <= 0.002 * target).all()
    assert target.sum() == pytest.approx(plan["size"].sum())


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([(1, "a", 1000), (2, "b", 10), (3, "c", 100), (4, None, 0)], "doc_id long, source string, size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets == pytest.approx({"a": 780.0, "b": 30.0, "c": 300.0, None: 0.0})


def test_flights_keep_both_totals():
    """Each flight keeps the document count and the expected words; large documents settle too."""
    size = np.sort(np.random.default_rng(1).lognormal(5, 1.5, 600).round() + 1)[::-1]
    settled = [mixing.flight(np.full(600, 0.3), size, np.random.default_rng([2, k])) for k in range(200)]
    for chance in settled:
        open_ = (chance > 0) & (chance < 1)
        assert open_.sum() <= 2 and chance.sum() == pytest.approx(180) and chance @ size == pytest.approx(0.3 * size.sum())
    assert abs(np.mean(settled, axis=0)[:20].mean() - 0.3) < 0.04
    equal = mixing.flight(np.full(10, 0.5), np.full(10, 7.0), np.random.default_rng(3))
    assert sorted(equal) == [0.0] * 5 + [1.0] * 5


def test_mix_of_odd_documents(spark):
    assert mixing.mix(table(spark)).columns[-1] == "copies"
    assert mixing.mix(table(spark, [])).count() == 0
    assert mixing.mix(table(spark, [(4, None), (5, "")])).count() == 0


def test_token_counts_equal_the_library_and_are_cached(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model = Tokenizer.from_file(path)
    rows = ROWS + [(20, "it's  <|endoftext|> we'll\n\n end  "), (21, "tab\t\x1c x y 你好 12½ \U0001f600"), (22, "\r\n a")]
    for _ in range(2):
        got = sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(table(spark, rows), path, f"{tmp_path}/cache").collect())
        assert got == sorted((i or 0, len((t or "").encode()), len(model.encode(t or "", add_special_tokens=False))) for i, t in rows)
        assert spark.read.parquet(f"{tmp_path}/cache").count() == len({t or "" for _, t in rows})


def test_license_notices(spark):
    rows = [(1, "x Released under the MIT License. y"), (2, "All rights reserved. CC BY; all rights reserved"), (3, None), (4, "the mit of a license"), (5, "Licensed under the Apache License, Version 2.0.")]
    got = {r.doc_id: r for r in licenses.scan_licenses(table(spark, rows)).collect()}
    assert [got[i].labels for i in range(1, 6)] == ["mit", "cc-by,reserved", "", "", "apache-2.0"]
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].last_word) == (8, 3, 0, 5)
    assert got[3].n_words == 0 and got[3].first_word is None
    assert licenses.scan_licenses(table(spark, [])).count() == 0


def test_every_notice_of_a_text_is_recognised(spark):
    notices = [t.notice for t in licenses.TEMPLATES]
    rows = [(1, f" {prose(0, 20)} ".join(notices)), (2, f"{notices[6]}. Released under the MIT License.")]
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(table(spark, rows + [(i, prose(i)) for i in range(3, 9)])).collect()}
    assert got[1] == ",".join(sorted({t.label for t in licenses.TEMPLATES} | {"cc-by", "gpl"}))
    assert got[2] == "bsd,mit"


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é\r\n\r\nsame</p>" * 20
    pages = [(1, "http://a/1", long), (2, "http://a/2 b", None), (3, None, long), (4, "u", "short"), (5, "u", "short"), (6, "u", "x" * 3_000_000)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r for r in warc.page_archive(spark, str(tmp_path)).collect()}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {3: 1}


def test_a_cut_archive_is_reported():
    record = b"WARC/1.1\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    pieces = [record[i : i + 5] for i in range(0, len(record), 5)]
    assert [r for _, r in warc.split_records(iter(pieces * 2))] == [record] * 2
    with pytest.raises(ValueError):
        list(warc.split_records(iter(pieces[:-3])))
    assert gzip.decompress(gzip.compress(record)) == record


def test_language_on_held_out_documents(spark, data_dir):
    found = language.document_languages(spark, f"{data_dir}/sf0.01").where("held_out")
    known = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    pairs = found.join(known, "doc_id").toPandas()
    assert (pairs["lang"] == pairs["lang_pred"]).mean() > 0.95
    letters = [(1, "½ ² Ⅷ 12 _"), (2, "你好"), (3, "½ a")]
    clashing = table(spark, letters).withColumnRenamed("key", "predicted_language")
    taught = spark.createDataFrame([(i, "some words", "en") for i in range(9)], "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang_pred for r in language.identify_language(clashing, taught).collect()} == {1: "und", 2: "en", 3: "en"}
    odd = language.identify_language(table(spark), table(spark).limit(0)).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}


def test_disguised_insults_are_restored(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    restore = toxicity.restorer(toxicity.trigram_model(docs))
    assert restore("You 1d10t, i d i o t! 4111111111111111") == "you idiot idiot! 4111111111111111"
    assert restore("i d ! o t, f o o and f  o  o") == "idiot, foo and foo"
    assert restore("covid19 of the 1990s and 1 2 3 4") == "covid19 of the 1990s and 1 2 3 4"
    known = [("you are an idiot today", 1), ("you are a friend today", 0)] * 60
    labels = spark.createDataFrame([(100 + i, y) for i, (_, y) in enumerate(known)], "doc_id long, toxic int")
    known = [(100 + i, f"{t} {i}x") for i, (t, _) in enumerate(known)]
    asked = table(spark, known + [(1, "what an 1d10t"), (2, "what a friend"), (3, None), (4, "")])
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(asked, labels).collect()}
    assert score[1] > 0.5 > score[2] and score[2] == score[3] == score[4]
    assert toxicity.score_toxicity(asked, labels.limit(0)).count() == 124


def test_restored_passages_are_the_likeliest_of_all_readings():
    rng = np.random.default_rng(4)
    model = np.log(rng.dirichlet(np.full(toxicity.CODES, 0.3), toxicity.PAIRS) + 1e-9).ravel().tolist()

    def score(text):
        codes = [0, 0, *(toxicity._CODES[ord(c)] for c in text), 0]
        return sum(model[(a * toxicity.CODES + b) * toxicity.CODES + c] for a, b, c in zip(codes, codes[1:], codes[2:]))

    for passage, spaced in [("1d10t", False), ("assshole", False), ("i d ! o t", True), ("a||b000", False), ("f.o..0 1", True)]:
        runs = [toxicity.readings(m[0], spaced) for m in toxicity._RUN.finditer(passage)]
        every = {}
        for parts in itertools.product(*runs):
            text, cost = "".join(t for t, _ in parts), sum(c for _, c in parts)
            every[text] = max(every.get(text, -np.inf), cost + score(text))
        assert every[toxicity.decode(passage, model, spaced)] == pytest.approx(max(every.values()))
    assert len(toxicity.decode("q1" * 200_000, model)) >= 400_000


def test_rare_insults_count(spark):
    """The words are made up; each insult stands in fewer than 1% of the toxic documents."""
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice(list("abcdefghijklm"), 6))
    insults = ["".join(rng.choice(list("nopqrstuvwxyz"), 7)) for _ in range(120)]
    rows = [(i, f"{word()} {insults[i // 2 % 120] if i % 2 else word()} {word()}") for i in range(4000)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(4000)], "doc_id long, toxic int")
    asked = [(9000 + i, f"{word()} {insult}") for i, insult in enumerate(insults)] + [(9900 + i, f"{word()} {word()}") for i in range(90)]
    score = toxicity.score_toxicity(table(spark, rows + asked), labels).where("doc_id >= 9000").toPandas()
    assert (score[score["doc_id"] < 9900]["score"] > 0.5).mean() > 0.9 and (score[score["doc_id"] >= 9900]["score"] < 0.5).all()
