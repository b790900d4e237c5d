"""Find personal data by weak supervision.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers;
those spans always stand.  A wider search adds candidates the patterns miss:
spelled-out addresses, national phone numbers, credentials.  On every candidate
several labelers vote: the shape of the text (regex), lists of known endings,
prefixes and key names (gazetteers), and the words in front (context).  No
labelled data is used: expectation-maximisation estimates from all votes how
reliable each labeler is, and a logistic span classifier is trained on the
resulting probabilities.  Candidates that it accepts join the spans.

A candidate's votes fit into a small integer, so only counts per vote pattern
reach the driver, however large the corpus is.  Null and empty texts have no
spans.  Positions are code points, the end excluded.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homesignal.llm.tables import read
from homesignal.plans.workspace import materialize

KINDS = ("email", "ip", "card", "phone", "secret")
LABELERS = ("shape", "gazetteer", "context", "separated")
Span = tuple[int, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPELLED = re.compile(r"[\w.+-]{1,64} ?(?:\(at\)|\[at\]) ?[\w-]{1,64}(?: ?(?:\(dot\)|\[dot\]|\.) ?[\w-]{2,24}){1,4}", re.I)
_NATIONAL = re.compile(r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])")
_ASSIGNED = re.compile(r"[=:] ?[\"']?([^\s\"',;]{8,})")
_KEY_NAME = re.compile(r"([A-Za-z_-]{2,40})[\"']? ?$")
_ACCESS_KEY = re.compile(r"(?<!\w)(?:AKIA|ASIA)[0-9A-Z]{16}(?!\w)")

#: Endings of common mail domains.
MAIL_ENDINGS = frozenset({"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu", "us", "ca"})
#: Names under which programs keep credentials.
SECRET_NAMES = ("password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "access_key", "private_key")
#: Words that announce each kind.
CONTEXT = {
    0: re.compile(r"mail|contact|write to", re.I),
    3: re.compile(r"phone|tel\b|call|fax|mobile|cell|contact", re.I),
    4: re.compile(r"password|passwd|secret|token|key|credential|login", re.I),
}


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses; each is found from its @ sign, so
    the work stays linear in texts without one."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def strict_spans(text: str) -> list[Span]:
    """(start, kind, end) of every strict match that passes its checks, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


def _proposals(text: str) -> Iterator[tuple[int, int, int, bool, bool]]:
    """(start, kind, end, shape vote, gazetteer vote) of what the wide search finds."""
    lowered = text.lower()
    if "(at)" in lowered or "[at]" in lowered:
        for m in _SPELLED.finditer(text):
            ending = re.split(r"[\W_]+", m[0])[-1].lower()
            yield m.start(), 0, m.end(), "dot" in m[0].lower() or "." in m[0], ending in MAIL_ENDINGS
    for m in _NATIONAL.finditer(text):
        yield m.start(), 3, m.end(), m[0][0] == "(" or m[0][3] == m[0][7], "2" <= m[0].lstrip("(")[0] <= "9"
    if "AKIA" in text or "ASIA" in text:
        for m in _ACCESS_KEY.finditer(text):
            yield m.start(), 4, m.end(), True, True
    if "=" in text or ":" in text:
        for m in _ASSIGNED.finditer(text):
            value = m[1]
            name = _KEY_NAME.search(text, max(0, m.start() - 48), m.start())
            known = bool(name) and name[1].lower().replace("-", "_").endswith(SECRET_NAMES)
            mixed = any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
            if known or (mixed and len(value) >= 16):
                yield m.start(1), 4, m.end(1), mixed, known


def candidates(text: str, taken: Iterable[Span]) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, pattern) of candidates outside the strict spans.

    The pattern holds the kind and a bit for each labeler that votes for it.
    """
    busy = sorted((a, b) for a, _, b in taken)
    out, end = [], -1
    for start, kind, stop, shape, listed in sorted(_proposals(text)):
        if start < end or any(a < stop and start < b for a, b in busy):
            continue
        before = text[max(0, start - 40) : start]
        context = bool(CONTEXT[kind].search(before))
        apart = not before or not before[-1].isalnum()
        votes = shape | listed << 1 | context << 2 | apart << 3
        out.append((start, kind, stop, kind << len(LABELERS) | votes))
        end = stop
    return out


def _scan(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        strict = strict_spans(text or "")
        listing = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in strict)
        rows.append((
            [{"start": a, "kind": k, "end": b} for a, k, b in strict],
            hashlib.sha256(listing.encode()).hexdigest(),
            [{"start": a, "kind": k, "end": b, "pattern": p} for a, k, b, p in candidates(text or "", strict)],
        ))
    return pd.DataFrame(rows, columns=["strict", "digest", "wide"])


SPAN = "start: int, kind: int, end: int"
SCANNED = f"strict array<struct<{SPAN}>>, digest string, wide array<struct<{SPAN}, pattern: int>>"


def _scanned(text: str) -> Column:
    return F.pandas_udf(_scan, SCANNED)(text)


def estimate_reliability(votes: np.ndarray, count: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each vote pattern marks real data.

    Two hidden classes with independent labelers; a weak prior says that a
    labeler is right more often than not, which keeps the classes apart and the
    estimate defined when there are few candidates.
    """
    hit, false_hit, share = np.full(votes.shape[1], 0.8), np.full(votes.shape[1], 0.3), 0.5
    real = np.full(len(votes), 0.5)
    for _ in range(rounds):
        yes = share * np.prod(np.where(votes, hit, 1 - hit), axis=1)
        no = (1 - share) * np.prod(np.where(votes, false_hit, 1 - false_hit), axis=1)
        real = yes / (yes + no)
        a, b = real * count, (1 - real) * count
        hit = (a @ votes + 8) / (a.sum() + 10)
        false_hit = (b @ votes + 3) / (b.sum() + 10)
        share = (a.sum() + 5) / (count.sum() + 10)
    return real


def train_classifier(patterns: dict[int, int], rounds: int = 400) -> dict[int, float]:
    """From counts per vote pattern to the classifier's probability of each pattern."""
    if not patterns:
        return {}
    code = np.array(sorted(patterns))
    count = np.array([patterns[c] for c in code.tolist()], dtype=float)
    votes = (code[:, None] >> np.arange(len(LABELERS))) & 1
    target = estimate_reliability(votes.astype(bool), count)
    kind = (code >> len(LABELERS))[:, None] == np.arange(len(KINDS))
    features = np.hstack([votes, kind, np.ones((len(code), 1))]).astype(float)
    weight, share = np.zeros(features.shape[1]), count / count.sum()
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-features @ weight))
        weight -= 2.0 * (features.T @ (share * (guess - target)) + 1e-4 * weight)
    return dict(zip(code.tolist(), (1 / (1 + np.exp(-features @ weight))).tolist()))


def _accepted(scanned: DataFrame) -> list[int]:
    """The vote patterns the trained classifier accepts; there are at most 80."""
    counts = scanned.select(F.explode("s.wide.pattern").alias("pattern")).groupBy("pattern").count()
    model = train_classifier({row["pattern"]: row["count"] for row in counts.collect()})
    return [pattern for pattern, chance in model.items() if chance >= 0.5]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, the strict spans and their digest, and all accepted spans."""
    scanned = materialize(docs.select("doc_id", _scanned("text").alias("s")), "spans")
    accepted = F.array(*[F.lit(p) for p in _accepted(scanned)]).cast("array<int>")
    added = F.transform(
        F.filter("s.wide", lambda x: F.array_contains(accepted, x["pattern"])),
        lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")),
    )
    return scanned.select(
        "doc_id", F.col("s.strict").alias("strict"), F.col("s.digest").alias("digest"),
        F.array_sort(F.concat("s.strict", added)).alias("spans"),
    )


def redact(docs: DataFrame) -> DataFrame:
    """The documents with each span replaced by its kind, such as ``[EMAIL]``.

    The texts are searched again rather than moved to the spans.
    """
    accepted = set(_accepted(materialize(docs.select(_scanned("text").alias("s")), "spans")))

    def mask(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            if text:
                strict = strict_spans(text)
                spans = sorted(strict + [c[:3] for c in candidates(text, strict) if c[3] in accepted])
                parts, end = [], 0
                for start, kind, stop in spans:
                    if start >= end:
                        parts += [text[end:start], f"[{KINDS[kind].upper()}]"]
                    end = max(end, stop)
                text = "".join(parts) + text[end:]
            out.append(text)
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", F.pandas_udf(mask, "string")("text"))


def _listing(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = find_personal_data(read(spark, root, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("strict", lambda x: x["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.col("digest").alias("base_sha256"), _listing(F.col("spans")).alias("spans"))
