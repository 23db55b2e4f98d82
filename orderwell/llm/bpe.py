"""Byte-level BPE encoding that reuses content-defined chunks, and decoding.

A rolling hash over the bytes cuts texts where their own content says so, so a
passage that many documents share gives the same chunks in all of them. Each
chunk is encoded once and looked up from then on. Tokens near a cut can differ
from those of the whole text; they are repaired by encoding the text around the
cut again, as far as the next places where the tokenizer splits in any context.
From there on the tokens of chunk and whole text agree exactly.

Every Python worker keeps its own table of chunks, which serves all documents
and tasks it sees. One table for the cluster would have to move every chunk's
text and tokens through a shuffle, which costs more than encoding them.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level BPE of this family splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WINDOW = 8
# A cut follows one window in 2**CUT_BITS, but no closer than MIN_CHUNK bytes.
CUT_BITS = 10
MIN_CHUNK = 256
# Bytes of chunks a worker remembers before it starts its table anew.
REMEMBERED = 16 << 20
# One space between two ASCII characters that aren't white space: the tokenizer
# always starts a new piece with it.
SPLIT = re.compile(rb"(?<=[!-~]) (?=[!-~])")
LAST_SPLIT = re.compile(rb"(?s).*(?<=[!-~])( )(?=[!-~])")


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file.

    Printable bytes stand for themselves, the others take the characters from
    256 on in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def cuts(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``, its own end included."""
    n, found = len(data), []
    if n > MIN_CHUNK:
        for r in range(WINDOW):
            windows = np.frombuffer(data, "<u8", (n - r) // WINDOW, r)
            hashed = (windows * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CUT_BITS)
            found.append(np.flatnonzero(hashed == 0) * WINDOW + (r + WINDOW))
    ends, last = [], 0
    for end in np.sort(np.concatenate(found)).tolist() if found else []:
        while end < n and data[end] & 0xC0 == 0x80:  # not within a character
            end += 1
        if end - last >= MIN_CHUNK and end < n:
            ends.append(end)
            last = end
    return [*ends, n]


class Codec:
    """Encoder and decoder for one vocabulary file of the tokenizers library."""

    def __init__(self, definition: str):
        spec, alphabet = json.loads(definition), byte_alphabet()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self.encoding = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        size = 1 + max([*ranks.values(), *special.values()])
        self.tokens = [b""] * size
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.tokens[i] = token
        decimal = [f"{i},".encode() for i in range(size)]
        self.width = np.array([len(d) for d in decimal])
        self.decimal = np.array(decimal).view(np.uint8).reshape(size, -1)
        self.known: dict[bytes, tuple] = {}
        self.held = 0

    def plain(self, data: bytes) -> list[int]:
        return self.encoding.encode(data.decode(), allowed_special="all") if data else []

    def chunk(self, data: bytes) -> tuple[bytes, np.ndarray, bytes] | None:
        """What stands before the first split, the tokens up to the last split, and the rest.

        None if the chunk doesn't hold two splits.
        """
        if data not in self.known:
            if self.held > REMEMBERED:
                self.known, self.held = {}, 0
            first, last = SPLIT.search(data), LAST_SPLIT.match(data)
            self.known[data] = None if not first or last.start(1) == first.start() else (
                data[:first.start()], np.array(self.plain(data[first.start():last.start(1)]), np.int32),
                data[last.start(1):])
            self.held += 2 * len(data)
        return self.known[data]

    def encode(self, text: str | None) -> np.ndarray:
        data = (text or "").encode()
        parts, loose, at = [], b"", 0
        ends = cuts(data)
        for end in ends if len(ends) > 1 else []:
            found = self.chunk(data[at:end])
            if found is None:
                loose += data[at:end]
            else:
                head, ids, tail = found
                parts += [np.array(self.plain(loose + head), np.int32), ids]
                loose = tail
            at = end
        parts.append(np.array(self.plain(loose + data[at:]), np.int32))
        return np.concatenate(parts)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode(errors="replace")

    def listed(self, ids: np.ndarray) -> bytes:
        """The ids in decimal, joined by commas."""
        digits = self.decimal[ids]
        return digits[np.arange(digits.shape[1]) < self.width[ids][:, None]].tobytes()[:-1]


@lru_cache(2)
def codec(definition: str) -> Codec:
    return Codec(definition)


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_tokens, ``ids`` and ``exact``: whether decoding gives the text back.

    ``tokenizer`` is the path of a vocabulary file on the Spark driver, which
    sends its contents to the tasks. Null texts are encoded as empty ones, and
    empty texts have no tokens. Repeated rows give repeated results.
    """
    def row(codec: Codec, text: str) -> tuple:
        ids = codec.encode(text)
        return len(ids), ids, codec.decode(ids) == text

    return _mapped(docs, tokenizer, row, {"n_tokens": pa.int64(), "ids": pa.list_(pa.int32()), "exact": pa.bool_()},
                   "doc_id long, n_tokens long, ids array<int>, exact boolean")


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 digests of the listed ids and of the decoded text.

    For comparing tokenizers over a corpus without storing its tokens; texts are
    treated as in :func:`encode`.
    """
    def row(codec: Codec, text: str) -> tuple:
        ids = codec.encode(text)
        return (len(ids), hashlib.sha256(codec.listed(ids)).hexdigest(),
                hashlib.sha256(codec.decode(ids).encode()).hexdigest())

    return _mapped(docs, tokenizer, row,
                   {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()},
                   "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _mapped(docs: DataFrame, tokenizer: str, row, columns: dict, schema: str) -> DataFrame:
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = [row(own, text or "") for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(v, t) for v, t in zip(zip(*rows), columns.values()))],
                    ["doc_id", *columns])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
