"""Write pages as WARC archives and make compressed archives seekable.

Archives often arrive as one gzip stream over the whole file, which has to be
inflated from the start to reach any record.  The normaliser inflates such a
stream once, in pieces, writes every record as a gzip member of its own and puts
an index of offsets beside the archive.  From then on any record is one seek
away, and reading spreads over as many tasks as wanted.

Of pages with equal payloads of at least 100 bytes, the one with the smallest
``page_id`` is stored as a response; the others become revisit records that
refer to it.  Null pages have an empty payload.  Rows with the same ``page_id``
and payload are all stored as the first of them is.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesignal.llm.tables import read
from homesignal.plans.workspace import materialize, scratch_path

MIN_REVISIT_BYTES = 100
PIECE = 1 << 20
INDEX = "archive string, offset long, length long, record_type string, record_id string"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def write_archives(pages: DataFrame, path: str, captured: str = "2026-01-01T00:00:00Z") -> None:
    """One gzip-compressed WARC file per partition, each a single gzip stream."""
    html = F.coalesce("html", F.lit(""))
    full = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    equal = full.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
    shared = materialize(equal.agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1"), "shared-payloads")
    rows = full.join(shared, "digest", "left").withColumn("revisit", F.coalesce(F.col("first_id") != F.col("page_id"), F.lit(False)))
    body = F.when(F.col("revisit"), F.lit(_HTTP)).otherwise(F.concat(F.lit(_HTTP), "html"))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")),
        F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(F.col("revisit"), F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first_id").cast("string"), F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("body").cast("string")),
    )
    records = rows.withColumn("body", body).select(F.concat(header, F.lit("\r\n\r\n"), "body").alias("value"))
    records.write.option("compression", "gzip").option("lineSep", "\r\n\r\n").text(path)


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri) if uri.startswith("file:") else uri)


def _inflated(stream) -> Iterator[bytes]:
    """The content of a gzip file in pieces, whatever its number of members."""
    inflater = zlib.decompressobj(31)
    while piece := stream.read(PIECE):
        while piece:
            yield inflater.decompress(piece)
            piece = inflater.unused_data
            if inflater.eof:
                inflater = zlib.decompressobj(31)


def _header(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and bytes of each record; one record is held at a time."""
    held = bytearray()
    searched, need, fields = 0, None, {}
    for piece in pieces:
        held += piece
        while True:
            if need is None:
                end = held.find(b"\r\n\r\n", max(0, searched - 3))
                if end < 0:
                    searched = len(held)
                    break
                fields = _header(bytes(held[:end]))
                need = end + 4 + int(fields["content-length"]) + 4
            if len(held) < need:
                break
            yield fields, bytes(held[:need])
            del held[:need]
            searched, need = 0, None
    if held.strip():
        raise ValueError("the archive ends inside a record")


def _normalize(target: str, level: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = _open(target)
        for path in (p for batch in batches for p in batch["path"]):
            source, name = _open(path)
            archive = f"{name.rsplit('/', 1)[-1].split('.')[0]}.warc.gz"
            rows, offset = [], 0
            # A repeated attempt writes files of its own and replaces the finished ones.
            draft = f"{folder}/.{archive}.{uuid.uuid4().hex}"
            with source.open_input_stream(name, compression=None) as read_, store.open_output_stream(draft, compression=None) as out:
                for fields, record in split_records(_inflated(read_)):
                    member = gzip.compress(record, level, mtime=0)
                    out.write(member)
                    rows.append((archive, offset, len(member), fields.get("warc-type"), fields.get("warc-record-id")))
                    offset += len(member)
            store.move(draft, f"{folder}/{archive}")
            with store.open_output_stream(f"{draft}.index", compression=None) as out:
                out.write("".join("\t".join(map(str, row[1:])) + "\n" for row in rows).encode())
            store.move(f"{draft}.index", f"{folder}/{archive}.index")
            yield pd.DataFrame(rows, columns=["archive", "offset", "length", "record_type", "record_id"])

    return run


def normalize_archives(spark: SparkSession, source: str, target: str, level: int = 6) -> DataFrame:
    """Rewrite every gzip archive of a folder record by record; return the index.

    ``target`` must be a folder that all executors share.
    """
    store, folder = _open(target)
    store.create_dir(folder, recursive=True)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    files = files.repartition(max(1, files.count()))
    return materialize(files.mapInPandas(_normalize(target, level), INDEX), "archive-index")


def _number(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Payload size and digest of each indexed record, read by offset."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _open(folder)
        for batch in batches:
            rows = []
            for archive, members in batch.groupby("archive", sort=False):
                with store.open_input_file(f"{base}/{archive}") as file:
                    for offset, length in zip(members["offset"], members["length"]):
                        file.seek(offset)
                        head, _, block = gzip.decompress(file.read(length))[:-4].partition(b"\r\n\r\n")
                        fields, payload = _header(head), block.partition(b"\r\n\r\n")[2]
                        rows.append((
                            _number(fields["warc-record-id"]), fields["warc-type"], len(payload),
                            hashlib.sha256(payload).hexdigest(), fields["warc-payload-digest"].removeprefix("sha256:"),
                            _number(fields.get("warc-refers-to")),
                        ))
            names = ["page_id", "record_type", "stored_bytes", "stored_digest", "payload_digest", "refers_to"]
            yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    schema = "page_id long, record_type string, stored_bytes long, stored_digest string, payload_digest string, refers_to long"
    return index.mapInPandas(run, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give revisit records the payload size of the response they refer to."""
    stored = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").alias("r")
    first = stored.join(revisits.select(F.col("refers_to").alias("page_id")).distinct(), "page_id", "left_semi")
    first = first.groupBy("page_id", "stored_digest").agg(F.max("stored_bytes").alias("payload_bytes")).alias("f")
    same = (F.col("r.refers_to") == F.col("f.page_id")) & (F.col("r.payload_digest") == F.col("f.stored_digest"))
    resolved = revisits.join(first, same).select("r.page_id", "f.payload_bytes", "r.payload_digest", "record_type", "refers_to")
    whole = stored.select("page_id", F.col("stored_bytes").alias("payload_bytes"), F.col("stored_digest").alias("payload_digest"), "record_type", "refers_to")
    return whole.union(resolved)


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as archives, normalise them and read every record back."""
    raw, seekable = scratch_path(spark, "warc-streams"), scratch_path(spark, "warc")
    write_archives(read(spark, root, "pages"), raw)
    index = normalize_archives(spark, raw, seekable)
    return resolve_revisits(materialize(read_records(index, seekable), "warc-records"))
