"""Ranked search of a set of query texts against all documents.

Queries are handled in tiles: a few of them with their own compact vocabulary.
Documents come in blocks whose term impacts form a dense matrix, and one matrix
product scores a block for all queries of a tile. Impacts and weights are whole
numbers and every sum stays below 2^53, so float64 arithmetic is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Terms are runs of ASCII letters, digits and all characters beyond ASCII.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
TOP = 10
# Part of a document's length that doesn't count, in percent of an average document.
SLOPE = 75
# Queries of a tile, and documents of a block.
TILE, BLOCK = 32, 256
# Text of the queries that one pass over the documents handles, in bytes. It bounds
# what is sent to every task.
PASS_BYTES = 16 << 20
# Impacts stay below this.
IMPACT_LIMIT = 1_000_000
NO_ID = np.iinfo(np.int64).max


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def exact_parts(weights: np.ndarray) -> list[np.ndarray]:
    """Matrices that add up to ``weights``, each safe to multiply by impacts in float64.

    One is enough unless a query repeats its terms some hundred thousand times.
    """
    most = (1 << 53) // (IMPACT_LIMIT * max(weights.shape[0], 1))
    parts = [np.minimum(weights, most)]
    while (weights := weights - parts[-1]).any():
        parts.append(np.minimum(weights, most))
    return [part.astype(np.float64) for part in parts]


@dataclass
class Tile:
    """Some queries, the places of their terms in the vocabulary, and the weights."""

    queries: np.ndarray
    column_of: np.ndarray  # by term of the vocabulary: its column here, or -1
    parts: list[np.ndarray]

    def scores(self, rows: np.ndarray, found: np.ndarray, impacts: np.ndarray, n: int) -> np.ndarray:
        """Scores of ``n`` documents, whose terms are given as (row, term, impact)."""
        columns = self.column_of[found]
        here = columns >= 0
        dense = np.zeros((n, self.parts[0].shape[0]))
        dense[rows[here], columns[here]] = impacts[here]
        return sum((dense @ part).astype(np.int64) for part in self.parts)


def best(query: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` rows of each query: highest score, then smallest document id."""
    order = np.lexsort((doc, -score, query))
    query, score, doc = query[order], score[order], doc[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < top
    return query[kept], score[kept], doc[kept]


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, number of terms, and place and count of those in the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = shared.value.get
        for batch in batches:
            sizes, places, counts = [], [], []
            for text in batch.column(1):
                found = terms(text.as_py())
                which, often = np.unique([p for t in found if (p := place(t)) is not None], return_counts=True)
                sizes.append(len(found))
                places.append(which.astype(np.int32))
                counts.append(often.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(places, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n long, terms array<int>, counts array<int>")


def make_tiles(queries: list[list[bytes]], vocabulary: dict[bytes, int], weights: np.ndarray) -> list[Tile]:
    tiles = []
    for at in range(0, len(queries), TILE):
        part = queries[at:at + TILE]
        known = sorted({vocabulary[t] for query in part for t in query})
        column_of = np.full(len(vocabulary), -1)
        column_of[known] = np.arange(len(known))
        table = np.zeros((len(known), len(part)), np.int64)
        for k, query in enumerate(part):
            np.add.at(table[:, k], column_of[[vocabulary[t] for t in query]], 1)
        tiles.append(Tile(np.arange(at, at + len(part)), column_of, exact_parts(table * weights[known][:, None])))
    return tiles


def score_blocks(counted: DataFrame, tiles: list[Tile], n_docs: int, n_terms: int, top: int) -> DataFrame:
    """Each task's best documents per query: query, score, doc_id."""
    shared = counted.sparkSession.sparkContext.broadcast(tiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.zeros(0, np.int64),) * 3
        least = np.ones(1 + max(int(t.queries[-1]) for t in shared.value), np.int64)  # lowest score that still counts
        for block in (batch.slice(at, BLOCK) for batch in batches for at in range(0, batch.num_rows, BLOCK)):
            ids = block.column(0).fill_null(NO_ID).to_numpy()
            length = SLOPE * block.column(1).to_numpy() * n_docs // max(n_terms, 1) + 100 - SLOPE
            places, counts = block.column(2), block.column(3)
            rows = np.repeat(np.arange(len(ids)), places.value_lengths().to_numpy())
            often = counts.flatten().to_numpy().astype(np.int64)
            impacts = 1000 * IMPACT_LIMIT * often // (1000 * often + 8 * length[rows])
            found = places.flatten().to_numpy()
            for tile in shared.value:
                scores = tile.scores(rows, found, impacts, len(ids))
                doc, query = np.nonzero(scores >= least[tile.queries])
                if len(doc):
                    new = tile.queries[query], scores[doc, query], ids[doc]
                    held = best(*map(np.concatenate, zip(held, new)), top)
                    full = np.flatnonzero(np.bincount(held[0], minlength=len(least)) == top)
                    least[full] = held[1][np.searchsorted(held[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in held], ["query", "score", "doc_id"])

    return counted.mapInArrow(run, "query long, score long, doc_id long")


def search_pass(docs: DataFrame, items: list, top: int) -> DataFrame:
    """Search for items that are few enough to be sent to every task."""
    queries = [terms(item.text) for item in items]
    vocabulary = {t: k for k, t in enumerate(sorted({t for query in queries for t in query}))}
    counted = count_terms(docs, vocabulary).checkpoint()
    size = counted.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    held_by = np.zeros(len(vocabulary), np.int64)  # documents by term
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held_by[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * size.docs + 2) / (2 * int(n) + 1))) for n in held_by], np.int64)
    found = score_blocks(counted, make_tiles(queries, vocabulary, weights), size.docs, size.terms, top)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    names = docs.sparkSession.createDataFrame([(k, item.item_id) for k, item in enumerate(items)], "query long, item_id long")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
                 .join(F.broadcast(names), "query")
                 .select("item_id", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score"))


def search(docs: DataFrame, items: DataFrame, top: int = TOP, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The ``top`` documents for every item: item_id, rank from 1, doc_id and score.

    A document scores for each term of an item that it holds: more for rare terms, for
    frequent ones in the document, and for short documents. Those without a common term aren't
    listed. Equal scores are ordered by doc_id, null last. Null texts have no terms.
    Equal rows of ``items`` are one item; other rows with a repeated item_id are
    ranked each on its own. Repeated documents are listed each. Without
    documents or items the result is empty.

    Items are read in passes of about ``pass_bytes``, each over all documents.
    """
    listed = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    size = listed.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n")).first()["n"]
    passes = size // pass_bytes + 1
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for k in range(passes):
        part = listed.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        if any(terms(item.text) for item in part):
            found = found.unionByName(search_pass(docs, part, top))
    return found
