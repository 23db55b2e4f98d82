"""SimHash near-duplicates with bit-sliced distance comparison.

A document's fingerprint is the bitwise majority over the hashes of its word
shingles. Two fingerprints link when they differ in few bits, and documents that
links connect form one group.

Fingerprints meet in buckets: cut into more blocks than bits may differ, two
linked fingerprints agree on some blocks, so no link is missed. Within a bucket
they are stored as vertical bit planes, 64 fingerprints to a machine word. One
pass over the planes updates 64 distances at once in carry-save counters, and a
word is abandoned as soon as all its distances exceed the radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.llm.components import smallest_linked
from orderwell.llm.joins import keep_chosen, splittable

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Fingerprints of one bucket that are compared in one piece; larger buckets are
# cut into parts, and every pair of parts is compared as a piece of its own.
PART_ROWS = 16384
# Expected fingerprints in a bucket before finer buckets are chosen.
BUCKET_ROWS = 4096

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 of each run of ``words`` words, in order, repeats included.

    A text of fewer words gives the hash of all of them, an empty one none.
    """
    parts = (text or "").encode().lower().split()  # bytes: ASCII letters and white space only
    if len(parts) <= words:
        return [xxhash.xxh64_intdigest(b" ".join(parts), SEED)] if parts else []
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = np.concatenate(([0], ends[:-words])).tolist()
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], SEED) for a, b in zip(starts, (ends[words - 1:] - 1).tolist())]


def majority(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each run of ``sizes`` hashes, the bits set in over half of them (no hashes: 0).

    Eight bits are counted at a time in the bytes of a word; runs are cut at 255
    hashes so that no byte overflows.
    """
    out = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    sizes = sizes[full].astype(np.int64)
    pieces = -(-sizes // 255)
    first = np.concatenate(([0], np.cumsum(pieces)[:-1]))
    within = np.arange(pieces.sum()) - np.repeat(first, pieces)
    starts = np.repeat(np.cumsum(sizes) - sizes, pieces) + 255 * within
    bits = np.zeros(len(full), np.uint64)
    for k in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(k)) & _LANES, starts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first)
        over = (2 * counts > sizes[:, None]).astype(np.uint8)
        bits |= np.ascontiguousarray(over).view(np.uint64).ravel() << np.uint64(k)
    out[full] = bits
    return out


def fingerprint_texts(texts: list[str | None], words: int = SHINGLE_WORDS) -> np.ndarray:
    hashes = [shingle_hashes(t, words) for t in texts]
    sizes = np.array([len(h) for h in hashes], np.int64)
    return majority(np.concatenate([np.array(h, np.uint64) for h in hashes]) if len(hashes) else
                    np.zeros(0, np.uint64), sizes)


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, ``text_key``, a hash of the text, and ``bits``, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                bits = fingerprint_texts(part.column(2).to_pylist(), words).view(np.int64)
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(bits)], ["doc_id", "text_key", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"),
                       F.col("text").cast("string")).mapInArrow(run, "doc_id long, text_key long, bits long")


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row p holds bit p of all fingerprints, 64 fingerprints to a word."""
    padded = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    padded[:len(prints)] = prints
    return np.stack([np.packbits(((padded >> np.uint64(p)) & np.uint64(1)).astype(np.uint8), bitorder="little")
                     .view(np.uint64) for p in range(64)])


def close_pairs(prints: np.ndarray, ends: np.ndarray, radius: int, at_once: int = 1 << 16
                ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j), i < j < ends[i], of fingerprints at most ``radius`` bits apart.

    Each row is compared with the words that hold the later rows of its bucket.
    A distance is counted in ``radius.bit_length()`` bits that start so high
    that the carry out of the top bit marks the first distance beyond the radius.
    """
    planes = bit_planes(prints)
    rows = np.arange(len(prints))
    rows = rows[ends > rows + 1]
    spans = (ends[rows] - 1) // 64 - (rows + 1) // 64 + 1
    done = np.cumsum(spans)
    width = radius.bit_length()
    start = (1 << width) - radius - 1
    at = 0
    while at < len(rows):
        to = max(at + 1, int(np.searchsorted(done, (done[at - 1] if at else 0) + at_once, "right")))
        some, n = rows[at:to], spans[at:to]
        at = to
        query = np.repeat(some, n)
        word = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + (query + 1) // 64
        low, high = query + 1 - 64 * word, ends[query] - 64 * word
        lanes = np.where(low > 0, _ALL << np.maximum(low, 0).astype(np.uint64), _ALL)
        lanes &= np.where(high < 64, ~(_ALL << np.minimum(high, 63).astype(np.uint64)), _ALL)
        beyond = ~lanes
        count = [np.full(len(query), _ALL if start >> b & 1 else 0, np.uint64) for b in range(width)]
        for p in range(64):
            carry = planes[p][word] ^ (np.uint64(0) - ((prints[query] >> np.uint64(p)) & np.uint64(1)))
            for b in range(width):
                count[b], carry = count[b] ^ carry, count[b] & carry
            beyond |= carry
            if p % 8 == 7:
                alive = beyond != _ALL
                if not alive.any():
                    break
                if alive.mean() < 0.7:
                    query, word, beyond = query[alive], word[alive], beyond[alive]
                    count = [c[alive] for c in count]
        else:
            near = np.flatnonzero(~beyond)
            hits = np.unpackbits((~beyond[near]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            i, lane = np.nonzero(hits)
            yield query[near[i]], 64 * word[near[i]] + lane


def join_roots(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the sets that links i-j connect; ``roots`` names each row's set by its smallest row."""
    while True:
        a, b = roots[i], roots[j]
        apart = a != b
        if not apart.any():
            return roots
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]


def link_buckets(buckets: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within the radius in each bucket, one per row at most."""
    edges = np.flatnonzero(np.diff(buckets)) + 1
    sizes = np.diff(np.concatenate(([0], edges, [len(buckets)])))
    ends = np.repeat(np.cumsum(sizes), sizes)
    roots = np.arange(len(prints))
    for i, j in close_pairs(prints, ends, radius):
        roots = join_roots(roots, i, j)
    linked = np.flatnonzero(roots != np.arange(len(roots)))
    return prints[linked], prints[roots[linked]]


def block_masks(rows: int, radius: int) -> list[int]:
    """Bit masks of which two fingerprints within the radius agree on at least one.

    The bits are cut into blocks, more than ``radius`` of them, and a mask keeps
    all but ``radius`` blocks. More rows take more blocks, hence wider masks and
    smaller buckets; the links found are the same.
    """
    blocks = radius + 1
    while blocks < 2 * radius and rows >> (64 * (blocks - radius) // blocks) > BUCKET_ROWS:
        blocks += 1
    bounds = [round(64 * b / blocks) for b in range(blocks + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(bounds, bounds[1:])]
    return [sum(kept) for kept in combinations(masks, blocks - radius)]


def links(prints: DataFrame, radius: int = MAX_DISTANCE, part_rows: int = PART_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``bits`` within the radius."""
    masks = block_masks(prints.count(), radius)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("bits", F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in signed]))
                          .alias("mask", "key"))
    parts = (keyed.groupBy("mask", "key").count().where("count > 1")
                  .select("mask", "key", F.ceil(F.col("count") / part_rows).cast("int").alias("parts")))
    placed = keyed.join(parts, ["mask", "key"]).withColumn(
        "part", F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1),
                      lambda other: (F.col("parts") == 1) | (other != F.col("part")))
    pieces = placed.select("bits", "mask", "key", "part", F.explode(others).alias("other")).select(
        F.xxhash64("mask", "key", F.least("part", "other"), F.greatest("part", "other")).alias("piece"), "bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # rows come sorted by piece; whole pieces are compared as they complete
        held, rows = [], 0
        for batch in batches:
            piece, bits = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            held.append((piece, bits))
            rows += len(piece)
            if rows < 2 * part_rows or piece[0] == piece[-1]:
                continue
            last = int(np.searchsorted(piece, piece[-1]))
            held[-1] = (piece[:last], bits[:last])
            yield found(held)
            held, rows = [(piece[last:], bits[last:])], len(piece) - last
        if held:
            yield found(held)

    def found(held) -> pa.RecordBatch:
        a, b = link_buckets(np.concatenate([h[0] for h in held]),
                            np.concatenate([h[1] for h in held]).view(np.uint64), radius)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (pieces.repartition("piece").sortWithinPartitions("piece")
                  .mapInArrow(run, "a long, b long").distinct())


def with_first(prints: DataFrame, first: Column, radius: int) -> DataFrame:
    """``prints`` with the smallest ``first`` of all rows in the group of each."""
    distinct = prints.groupBy("bits").agg(F.min(first).alias("first")).checkpoint()
    stars = smallest_linked(links(distinct.select("bits"), radius))
    grouped = distinct.join(stars, distinct["bits"] == stars["node"], "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root"))
    firsts = splittable(grouped.groupBy(F.col("root").alias("group")).agg(F.min("first").alias("group_first")))
    named = grouped.join(firsts, grouped["root"] == firsts["group"]).select(F.col("bits").alias("of"), "group_first")
    return prints.join(named, prints["bits"] == named["of"]).drop("of")


def group_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id of its group.

    Returns doc_id, fingerprint (16 hex digits) and component_id. Null and empty
    texts have fingerprint zero and link like any other. Repeated rows share
    their fingerprint and group. A group whose doc_id are all null has a null
    component_id. An empty table gives an empty table.
    """
    prints = fingerprints(docs, words).checkpoint()
    return with_first(prints, F.col("doc_id"), radius).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), F.col("group_first").alias("component_id"))


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """One document of each group of near copies, with the columns of ``docs``.

    The one with the smallest doc_id stays, a null doc_id counting as largest; of
    different texts with that doc_id, the one with the smallest hash.
    """
    prints = fingerprints(docs, words).checkpoint()
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    verdict = with_first(prints, own, radius).select("doc_id", "text_key", own.eqNullSafe(F.col("group_first")).alias("kept"))
    return keep_chosen(docs, F.xxhash64("text"), verdict)
