"""Token counts with a cache keyed by content and tokenizer version.

A text's key is the SHA-256 of what the tokenizer sees; the version is the
SHA-256 of the tokenizer file.  Texts whose key and version are in the cache are
only joined; of the others each distinct text is encoded once and its count is
appended.  A second run over the same texts encodes nothing, and a new tokenizer
never meets counts of the old one.

Null texts count as empty and have no tokens.  Repeated texts share one entry.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesignal.llm.tables import read
from homesignal.plans.workspace import scratch_path

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"
MAX_TOKENS = 512
KNOWN_PIECES = 500_000
_loaded: dict[str, object] = {}

#: How byte-level tokenizers cut a text before they merge within the pieces.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters that regular expression engines class differently.
_DOUBTFUL = re.compile(r"[\x1c-\x1f\x85\u180e\u200b\ufeff]")


class PieceCounts(dict):
    """The number of tokens of each piece, encoded by the library when first seen."""

    def __init__(self, model):
        super().__init__()
        self.model = model

    def __missing__(self, piece: str) -> int:
        if len(self) >= KNOWN_PIECES:
            self.clear()
        self[piece] = count = len(self.model.encode(piece, add_special_tokens=False))
        return count


def piecewise(model) -> Callable[[list[str]], list[int]] | None:
    """A count by pieces for tokenizers whose tokens never cross them, else None.

    Words repeat far more often than texts, so this encodes much less.  Texts
    with the string of an added token or a doubtful character go through the
    library whole.
    """
    config = json.loads(model.to_str())
    split = config["pre_tokenizer"] or {}
    if config["normalizer"] or config["model"]["type"] != "BPE" or split.get("type") != "ByteLevel":
        return None
    if split["add_prefix_space"] or not split["use_regex"]:
        return None
    whole = re.compile("|".join([_DOUBTFUL.pattern, *(re.escape(t["content"]) for t in config["added_tokens"])]))
    known = PieceCounts(model)

    def count(text: str) -> int:
        if whole.search(text):
            return len(model.encode(text, add_special_tokens=False))
        return sum(map(known.__getitem__, _PIECES.findall(text)))

    return lambda texts: [count(text) for text in texts]


def _encoder(name: str, version: str):
    """The number of tokens of each text, by the library that the file is for."""
    if version not in _loaded:
        path = SparkFiles.get(name)
        if name.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            _loaded[version] = lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            _loaded[version] = piecewise(model) or (
                lambda texts: [len(x) for x in model.encode_batch_fast(texts, add_special_tokens=False)]
            )
    return _loaded[version]


def _encode(name: str, version: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = _encoder(name, version)
        for batch in batches:
            texts = batch["text"].tolist()
            tokens = [n for i in range(0, len(texts), 64) for n in count(texts[i : i + 64])]
            yield pd.DataFrame({"content": batch["content"], "tokenizer": version, "n_tokens": tokens})

    return run


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """``doc_id``, bytes and tokens of every document; new counts join the cache."""
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    spark.sparkContext.addFile(tokenizer_path)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("content", F.sha2("text", 256))
    try:
        known = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = spark.createDataFrame([], CACHE_SCHEMA)
    known = known.where(F.col("tokenizer") == version)
    misses = texts.join(known, "content", "left_anti").groupBy("content").agg(F.first("text").alias("text"))
    encoded = misses.mapInPandas(_encode(os.path.basename(tokenizer_path), version), CACHE_SCHEMA)
    encoded.write.mode("append").parquet(cache_path)
    # Two runs at once may both have added a text.
    counts = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
    counts = counts.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    sized = texts.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))
    return sized.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")


def document_tokens(spark: SparkSession, root: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer)
    counts = count_tokens(read(spark, root, "documents"), path, scratch_path(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
