"""Web archives compressed record by record with a dictionary of their own.

Pages are written as WARC records, each in a Zstandard frame of its own, so that
one record can be read without the others. Short records compress badly alone;
each archive therefore trains a dictionary on its first records and carries it
in a leading skippable frame, where any reader finds it.

A task writes one archive under a temporary name and renames it when complete.
A task that runs again replaces its archive by an equal one.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwell.llm.joins import splittable
from orderwell.llm.text import whole

# Skippable frame that holds the dictionary, as WARC readers expect it.
DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 64 << 10
# Records that a dictionary is trained on: the first ones up to this size.
TRAINING_BYTES = 4 << 20
LEAST_SAMPLES = 16
LEVEL = 6
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record. A revisit has headers only; page ids are extension headers."""
    block = b"" if revisit else (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                                 b"Content-Length: %d\r\n\r\n" % len(payload)) + payload
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {url} {revisit}")
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{name}>",
        "WARC-Date": "1970-01-01T00:00:00Z",  # pages carry no time of capture
        "WARC-Target-URI": quote(url or f"urn:page:{page_id}", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Payload-Length": len(payload),
        "WARC-Page-ID": page_id, "WARC-Refers-To-Page-ID": refers_to,
        "WARC-Profile": REVISIT if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archive(records: Iterable[bytes], out) -> int:
    """Write records to a binary file; returns how many."""
    records = iter(records)
    first, size = [], 0
    for r in records:
        first.append(r)
        size += len(r)
        if size >= TRAINING_BYTES:
            break
    dictionary = None
    if len(first) >= LEAST_SAMPLES:
        try:
            dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8 + 1024), first)
        except zstandard.ZstdError:
            pass  # the samples have too little in common: such records are written without
    if dictionary:
        data = dictionary.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
    compressor = zstandard.ZstdCompressor(LEVEL, dict_data=dictionary)
    count = 0
    for part in (first, records):
        for r in part:
            out.write(compressor.compress(r))
            count += 1
    return count


def read_archive(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of every record of a binary file, one at a time."""
    start, dictionary = file.read(8), None
    if len(start) == 8 and struct.unpack("<I", start[:4])[0] == DICTIONARY_FRAME:
        data = file.read(struct.unpack("<I", start[4:])[0])
        if data.startswith(ZSTD_FRAME):
            data = zstandard.ZstdDecompressor().decompress(data)
        dictionary = zstandard.ZstdCompressionDict(data)
    else:
        file.seek(0)
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        file, read_across_frames=True), 1 << 16)
    while stream.readline():
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers["Content-Length"]))
        stream.read(4)
        yield headers, block.partition(b"\r\n\r\n")[2]


def plan_records(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Pages with ``refers_to``: the page whose response has the same payload.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the
    largest page_id is the response; rows that repeat it are responses too. Null
    payloads are empty, and pages without an id refer to others but are never
    referred to, unless the whole group has none.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), whole(F.col("html")).alias("html"))
    rows = rows.withColumn("payload", F.sha2("html", 256))
    heads = splittable(rows.where(F.octet_length("html") >= min_bytes)
                           .groupBy(F.col("payload").alias("same")).agg(F.max("page_id").alias("head")))
    return rows.join(heads, rows["payload"] == heads["same"], "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("head")), F.col("head")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Archive all pages below ``folder``; returns archive and n_records of each file.

    ``folder`` is a path or URI that all executors share.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for at in range(batch.num_rows):
                    page_id, url, html, refers_to = (c[at].as_py() for c in batch.columns)
                    yield record(page_id, url, html.encode(), refers_to, refers_to is not None)

        task = TaskContext.get()
        store, base = fs.FileSystem.from_uri(folder)
        path = f"{base}/part-{task.partitionId():06}.warc.zst"
        store.create_dir(base, recursive=True)
        with store.open_output_stream(part := f"{path}.{task.taskAttemptId()}.tmp", compression=None) as out:
            count = write_archive(records(), out)
        store.move(part, path)
        yield pa.RecordBatch.from_arrays([pa.array([path.rpartition("/")[2]]), pa.array([count])],
                                         ["archive", "n_records"])

    return plan_records(pages, min_bytes).mapInArrow(run, "archive string, n_records long").checkpoint()


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the archives that :func:`write_archives` lists.

    Digests and lengths of responses are taken from the payload as read; those
    of revisits are the ones recorded.
    """
    def row(headers: dict[str, str], payload: bytes) -> dict:
        number = lambda name: int(headers[name]) if name in headers else None
        response = headers["WARC-Type"] == "response"
        return {"page_id": number("WARC-Page-ID"),
                "payload_bytes": len(payload) if response else number("WARC-Payload-Length"),
                "payload_digest": sha1_base32(payload) if response else headers["WARC-Payload-Digest"][5:],
                "record_type": headers["WARC-Type"], "refers_to": number("WARC-Refers-To-Page-ID")}

    kinds = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("record_type", pa.string()), ("refers_to", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with store.open_input_file(f"{base}/{name}") as file:
                    for headers, payload in read_archive(file):
                        rows.append(row(headers, payload))
                        if len(rows) == 4096:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    return archives.select("archive").mapInArrow(run, READ_SCHEMA)
