"""Web pages as WARC archives: written by many tasks, the same bytes on every run.

Pages are sorted by ``page_id`` and cut into shards of ``SHARD_PAGES``. A shard's records
go to files in that order; a new file begins once the compressed size passes
``FILE_BYTES``. Each record is a gzip member of its own, with headers and digests made
from its payload. Files get their names when complete, and a manifest written last lists
them, so a lost task or job never leaves half an archive that looks whole.

Of pages with equal payloads of ``REVISIT_BYTES`` or more, the one with the largest id is
stored as ``response``; the others are ``revisit`` records that name it.

A null html is an empty payload. Null urls get a urn. Rows that repeat an id are records of
their own; one with a null id sorts first and is never referred to. An empty table gives a manifest
without files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.files import committed, locate, read_manifest, write_manifest
from adlens.operators.explore import with_position
from adlens.session import scratch_path, stored

SHARD_PAGES = 20_000
FILE_BYTES = 64 << 20
REVISIT_BYTES = 1000
DATE = "2026-03-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: int | None, digest: bytes) -> str:
    """A URN that holds the page id and the start of the payload's digest."""
    half = ((page_id or 0) % (1 << 64)).to_bytes(8, "big") + digest[:8]
    return f"<urn:uuid:{half.hex()[:8]}-{half.hex()[8:12]}-{half.hex()[12:16]}-{half.hex()[16:20]}-{half.hex()[20:]}>"


def _page_of(record_id: str) -> int:
    number = int(re.sub("[^0-9a-f]", "", record_id.removeprefix("<urn:uuid:"))[:16], 16)
    return number - (1 << 64) if number >> 63 else number


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One WARC record: the page as a response, or a revisit of page ``refers_to``."""
    sha1 = hashlib.sha1(payload).digest()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    own = _record_id(page_id, sha1)
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", own), ("WARC-Date", date),
        ("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else own[1:-1]),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(sha1).decode()),
        ("WARC-Block-Digest", "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()),
        *([("WARC-Profile", PROFILE), ("WARC-Refers-To", _record_id(refers_to, sha1))] if refers_to is not None else []),
        *([("Page-ID", page_id)] if page_id is not None else []),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block)),
    ]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = DATE) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives into the new folder ``folder``."""
    scratch = scratch_path(pages.sparkSession, "archive-plan")
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    light = stored(rows.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("bytes")), f"{scratch}/pages")
    kept = light.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
    # Stored first, so that a payload with very many copies can be split in the join.
    kept = stored(kept.where("copies > 1 and refers_to is not null").drop("copies"), f"{scratch}/kept")
    revisits = light.join(kept, "digest").where("not page_id <=> refers_to").select("page_id", "digest", "refers_to").distinct()
    # The first page of each shard; their number is that of the pages over SHARD_PAGES.
    placed = with_position(light.select("page_id"), [F.col("page_id").asc_nulls_first()])
    cuts = np.array(sorted(r[0] for r in placed.where((F.col("position") % SHARD_PAGES == 1) & F.col("page_id").isNotNull()).select("page_id").collect()), np.int64)

    @F.arrow_udf("int")
    def shard(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False), "right"), pa.int32())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(batch.column(c).to_pylist() for c in ("shard", "page_id", "digest", "refers_to", "url", "payload"))))
        row = next(rows, None)
        while row is not None:
            own, number = row[0], 0
            while row is not None and row[0] == own:
                name, records, size, checksum = f"shard-{own:06d}-{number:04d}.warc.gz", 0, 0, 0
                page, seen = row[1], {}
                with committed(f"{folder}/{name}") as out:
                    while row is not None and row[0] == own and size < FILE_BYTES:
                        _, page_id, digest, refers_to, url, payload = row
                        if page_id != page:
                            page, seen = page_id, {}
                        if payload is None:  # a note ahead of the page that is to be a revisit
                            seen[digest] = refers_to
                        else:
                            data = gzip.compress(record(page_id, url, payload, seen.get(hashlib.sha1(payload).hexdigest()) if seen else None, date), 6, mtime=0)
                            out.write(data)
                            records, size, checksum = records + 1, size + len(data), zlib.crc32(data, checksum)
                        row = next(rows, None)
                number += 1
                yield pa.RecordBatch.from_pydict({"name": [name], "records": [records], "bytes": [size], "crc32": [checksum]})

    none = lambda kind: F.lit(None).cast(kind)
    notes = revisits.select("page_id", "digest", "refers_to", none("string").alias("url"), none("binary").alias("payload"))
    both = notes.unionByName(rows.select("page_id", none("string").alias("digest"), none("long").alias("refers_to"), "url", "payload"))
    dealt = both.withColumn("shard", shard("page_id")).repartition("shard").sortWithinPartitions(
        "shard", "page_id", F.col("payload").isNotNull(), "url", "payload")
    files = dealt.mapInArrow(write, "name string, records long, bytes long, crc32 long").collect()  # a row per file
    write_manifest(folder, sorted((r.asDict() for r in files), key=lambda r: r["name"]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Per record ``page_id``, ``url``, ``record_type``, ``payload`` (null for revisits),
    ``payload_bytes``, ``payload_digest`` (SHA-1 in hex; checked for responses) and ``refers_to``."""
    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload": pa.binary(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string(), "refers_to": pa.int64()}

    def one(f: gzip.GzipFile) -> dict | None:
        if not f.readline():
            return None
        fields = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(f.readline, b"\r\n"))
        head, _, body = f.read(int(fields["Content-Length"])).partition(b"\r\n\r\n")
        f.read(4)
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
        response = fields["WARC-Type"] == "response"
        if response and hashlib.sha1(body).digest() != digest:
            raise ValueError(f"damaged payload: {fields['WARC-Record-ID']}")
        return {"page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None, "url": fields["WARC-Target-URI"],
                "record_type": fields["WARC-Type"], "payload": body if response else None,
                "payload_bytes": int(head.rpartition(b"Content-Length: ")[2]), "payload_digest": digest.hex(),
                "refers_to": None if response else _page_of(fields["WARC-Refers-To"])}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("name").to_pylist():
                store, path = locate(f"{folder}/{name}")
                with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as f:
                    rows, size = [], 0
                    while row := one(f):
                        rows.append(row)
                        size += len(row["payload"] or b"")
                        if size > 4 << 20 or len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    names = [(e["name"],) for e in read_manifest(folder)]
    listed = spark.createDataFrame(names, "name string").repartition(max(1, len(names)))
    return listed.mapInArrow(read, "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long")
