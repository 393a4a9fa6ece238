"""Web pages as WARC archives: written in bulk, made seekable record by record, and read back."""

from __future__ import annotations

import gzip
import json
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recweave.session import run_folder

BLOCK = 1 << 20
RECORDS_A_READ = 500
VERSION = "WARC/1.1"
GZIP = 16 + zlib.MAX_WBITS


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system behind a folder's address, and the folder's path there."""
    if folder.startswith("file:"):
        folder = folder[5:]
        folder = "/" + folder.lstrip("/")
    return fs.FileSystem.from_uri(folder)


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One record. A revisit holds the HTTP head only, with the length of the payload it leaves out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    named = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        named["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        named["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    head = "".join(f"{k}: {v}\r\n" for k, v in named.items())
    return f"{VERSION}\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives of one gzip stream each; returns their names.

    Of pages with equal payloads of ``min_bytes`` bytes or more, the one with the largest id is
    written in full and the others refer to it; repeated rows of that page are all in full. A null
    html is an empty payload. Each task writes a file of its own name, so a task that runs again
    leaves the first file unused.
    """
    body = F.coalesce("html", F.lit(""))
    marked = pages.select("page_id", "url", body.alias("html"), F.sha1(body).alias("digest"))
    largest = marked.where(F.octet_length("html") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("largest"))
    joined = marked.join(largest, "digest", "left").withColumn(
        "revisit", (F.octet_length("html") >= min_bytes) & ~F.col("page_id").eqNullSafe(F.col("largest"))
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw, mode="wb") as out:
            for batch in batches:
                for row in batch.to_pylist():
                    digest = b32encode(bytes.fromhex(row["digest"])).decode()
                    out.write(_record(row["page_id"], row["url"], row["html"].encode(), digest, row["largest"], row["revisit"], date))
        yield pa.RecordBatch.from_arrays([pa.array([name])], ["archive"])

    store, path = open_store(folder)
    store.create_dir(path)
    return joined.mapInArrow(write, "archive string").checkpoint()


def split_records(source: BinaryIO, out: BinaryIO) -> list[tuple[int, int]]:
    """Copy an archive so that each record is a gzip member; offset and length of each member.

    ``source`` is inflated once, block by block, whether it is one stream or many; no record is
    held whole.
    """
    members, at = [], 0
    with gzip.GzipFile(fileobj=source) as stream:
        while line := stream.readline():
            if line == b"\r\n":
                continue
            packer, begin, length = zlib.compressobj(wbits=GZIP), at, 0
            while True:
                at += out.write(packer.compress(line))
                if line == b"\r\n":
                    break
                if line.lower().startswith(b"content-length:"):
                    length = int(line.split(b":")[1])
                if not (line := stream.readline()):
                    raise ValueError("the archive ends inside a record's head")
            while length:
                if not (block := stream.read(min(length, BLOCK))):
                    raise ValueError("the archive ends inside a record")
                length -= len(block)
                at += out.write(packer.compress(block))
            at += out.write(packer.compress(b"\r\n\r\n") + packer.flush())
            members.append((begin, at - begin))
    return members


def make_seekable(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite each archive below ``target`` record by record, with an offset index beside it.

    The index is a file of one JSON line per record: ``offset`` and ``length`` of its gzip member.
    Returns the new archives' names.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (store, old), (_, new) = open_store(source), open_store(target)
        for batch in batches:
            made = []
            for name in batch.column(0).to_pylist():
                made.append(f"{uuid.uuid4().hex}.warc.gz")
                with (
                    store.open_input_stream(f"{old}/{name}", compression=None) as read,
                    store.open_output_stream(f"{new}/{made[-1]}", compression=None) as out,
                ):
                    members = split_records(read, out)
                with store.open_output_stream(f"{new}/{made[-1]}.index", compression=None) as index:
                    for offset, length in members:
                        index.write(json.dumps({"offset": offset, "length": length}).encode() + b"\n")
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.string())], ["archive"])

    store, path = open_store(target)
    store.create_dir(path)
    return archives.mapInArrow(rewrite, "archive string").checkpoint()


def _number(uri: str | None) -> int | None:
    digits = (uri or "").strip("<>").rpartition(":")[2]
    return int(digits) if digits else None


def parse_record(data: bytes) -> dict:
    """Head fields and payload of one inflated record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    named = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(named["Content-Length"])].partition(b"\r\n\r\n")
    told = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    return {
        "page_id": _number(named["WARC-Record-ID"]),
        "url": named["WARC-Target-URI"],
        "record_type": named["WARC-Type"],
        "payload_bytes": int(told["Content-Length"]),
        "payload_digest": named["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": _number(named.get("WARC-Refers-To")),
        "payload": None if named["WARC-Type"] == "revisit" else payload,
    }


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of seekable archives; a revisit's payload is null.

    The indexes are cut into runs of records, which any task can fetch by their offsets.
    """
    fields = {
        "page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_bytes": pa.int64(),
        "payload_digest": pa.string(), "refers_to": pa.int64(), "payload": pa.binary(),
    }

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for batch in batches:
            rows = []
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{path}/{name}.index", compression=None) as index:
                    members = [json.loads(line) for line in index.read().splitlines()]
                for i in range(0, len(members), RECORDS_A_READ):
                    run = members[i : i + RECORDS_A_READ]
                    rows.append((name, run[0]["offset"], [m["length"] for m in run]))
            columns = list(zip(*rows, strict=True)) or [[]] * 3
            kinds = [pa.string(), pa.int64(), pa.list_(pa.int64())]
            made = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(made, ["archive", "offset", "lengths"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for batch in batches:
            for run in batch.to_pylist():
                with store.open_input_file(f"{path}/{run['archive']}") as archive:
                    archive.seek(run["offset"])
                    records = [parse_record(zlib.decompress(archive.read(n), GZIP)) for n in run["lengths"]]
                yield pa.RecordBatch.from_pylist(records, pa.schema(list(fields.items())))

    runs = archives.mapInArrow(plan, "archive string, offset long, lengths array<long>").repartition("archive", "offset")
    return runs.mapInArrow(
        fetch, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``pages`` as archives, make them seekable, and report every record read back."""
    out = run_folder(spark, "archives")
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    seekable = make_seekable(write_archives(pages, f"{out}/streams"), f"{out}/streams", f"{out}/records")
    return read_archives(seekable, f"{out}/records").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
