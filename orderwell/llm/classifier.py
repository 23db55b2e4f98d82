"""Text quality by a factorisation machine.

A text is described by its hashed words, by structure statistics cut into steps,
and by its length. Each feature has a weight and a short vector; two features
that occur together add the product of their vectors. The sum over all pairs
equals half of (square of the sum - sum of the squares), so a score takes time
in proportion to the features, not to their pairs.

The model is fitted on a bounded sample of labelled documents and then scores
every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.llm.text import whole

WORD_BUCKETS = 1 << 15
STEPS = 16
RANK = 8
# Labelled documents the model is fitted on at most.
MAX_FITTED = 10_000
HOLD_OUT_FOLDS = 5


def fold(doc_id: Column) -> Column:
    """A stable fold 0 to 4 of each document id; fold 0 is never fitted on."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % HOLD_OUT_FOLDS


def statistics(data: bytes, words: list[bytes], distinct: int) -> list[float]:
    """Structure of a text as numbers from 0 to 1."""
    size, n = max(len(data), 1), max(len(words), 1)
    letters = data.translate(None, b"\t\n\x0b\x0c\r 0123456789!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
    upper = len(letters) - len(letters.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    digits = size - len(data.translate(None, b"0123456789"))
    symbols = len(data) - len(data.translate(None, b"#*$%&|<>{}[]\\^~_=+@"))
    marks = len(data) - len(data.translate(None, b"!?;:"))
    lines = data.split(b"\n")
    return [upper / max(len(letters), 1), digits / size, 4 * symbols / size, 4 * marks / size, distinct / n,
            len(data) / n / 16, len(set(lines)) / len(lines), len(lines) / n,
            sum(a == b for a, b in zip(words, words[1:])) / n, np.log2(size) / 24]


N_STATISTICS = len(statistics(b"", [], 0))
N_FEATURES = WORD_BUCKETS + N_STATISTICS * STEPS


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a text's features; hashed words share a norm of one."""
    data = (text or "").encode()
    words = data.split()
    distinct = set(words)
    hashed = np.array([zlib.crc32(w) % WORD_BUCKETS for w in distinct], np.int32)
    hashed.sort()
    steps = [WORD_BUCKETS + k * STEPS + min(STEPS - 1, int(v * STEPS))
             for k, v in enumerate(statistics(data, words, len(distinct)))]
    values = np.concatenate([np.full(len(hashed), 1 / np.sqrt(max(len(hashed), 1))), np.full(len(steps), 0.5)])
    return np.concatenate([hashed, np.array(steps, np.int32)]), values.astype(np.float32)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def raw(self, index: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of rows whose features begin at ``starts``, and their vector sums."""
        scaled = self.vectors[index] * value[:, None]
        sums = np.add.reduceat(scaled, starts)
        pairs = 0.5 * (sums ** 2 - np.add.reduceat(scaled ** 2, starts)).sum(1)
        return self.bias + np.add.reduceat(self.weights[index] * value, starts) + pairs, sums

    def scores(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Probability of label 1 for each row."""
        return 1 / (1 + np.exp(-np.clip(self.raw(*stacked(rows))[0], -30, 30).astype(np.float64)))


def stacked(rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(r[0]) for r in rows])
    return np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows]), np.cumsum(sizes) - sizes


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 3, updates: int = 400,
        batch: int = 64, rate: float = 0.1, decay: float = 1e-5, seed: int = 7) -> FactorisationMachine:
    """Logistic loss, minimised by Adagrad over shuffled batches.

    Runs over the rows ``epochs`` times, more often where that gives fewer than
    ``updates`` steps.

    Without rows of both labels the model gives the share of label 1, or 0.5.
    """
    random = np.random.default_rng(seed)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(N_FEATURES, np.float32),
                                 random.normal(0, 0.05, (N_FEATURES, RANK)).astype(np.float32))
    if len(set(labels.tolist())) < 2:
        model.vectors[:] = 0
        return model
    seen_w, seen_v = np.full(N_FEATURES, 1e-2, np.float32), np.full((N_FEATURES, RANK), 1e-2, np.float32)
    for _ in range(max(epochs, -(-updates * batch // len(rows)))):
        order = random.permutation(len(rows))
        for at in range(0, len(order), batch):
            some = order[at:at + batch]
            index, value, starts = stacked([rows[i] for i in some])
            raw, sums = model.raw(index, value, starts)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[some]).astype(np.float32)
            row = np.repeat(np.arange(len(some)), np.diff(np.append(starts, len(index))))
            slope = (error[row] * value)[:, None]
            own = model.vectors[index]
            gradient = np.concatenate([slope, slope * (sums[row] - own * value[:, None])], axis=1)
            order_by = np.argsort(index, kind="stable")
            touched, first = np.unique(index[order_by], return_index=True)
            total = np.add.reduceat(gradient[order_by], first) / len(some)
            step_w, step_v = total[:, 0] + decay * model.weights[touched], total[:, 1:] + decay * model.vectors[touched]
            seen_w[touched] += step_w ** 2
            seen_v[touched] += step_v ** 2
            model.weights[touched] -= rate * step_w / np.sqrt(seen_w[touched])
            model.vectors[touched] -= rate * step_v / np.sqrt(seen_v[touched])
            model.bias -= rate * float(error.mean())
    return model


def fit_on(docs: DataFrame, labels: DataFrame, limit: int = MAX_FITTED) -> FactorisationMachine:
    """Fit on at most ``limit`` labelled documents outside fold 0, drawn by a hash of the id.

    ``labels`` has doc_id and quality (0 or 1; null rows are left out). Features
    are built in the tasks; only those of the sample reach the Spark driver.
    """
    sample = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & (fold(F.col("doc_id")) != 0))
                    .groupBy(F.col("doc_id").alias("fit_id")).agg(F.max("quality").alias("quality"))
                    .orderBy(F.xxhash64("fit_id"), "fit_id").limit(limit))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py()) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([r[0].tobytes() for r in rows], pa.binary()),
                 pa.array([r[1].tobytes() for r in rows], pa.binary())], ["doc_id", "quality", "index", "value"])

    # the sample is bounded by ``limit``, hence fit to send to every task
    texts = docs.select("doc_id", "text")
    rows = (texts.join(F.broadcast(sample), texts["doc_id"] == sample["fit_id"])
                 .select("fit_id", F.col("quality").cast("int"), whole(F.col("text")))
                 .mapInArrow(run, "doc_id long, quality int, index binary, value binary").toArrow())
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
    index, value = rows["index"].to_pylist(), rows["value"].to_pylist()
    return fit([(np.frombuffer(index[i], np.int32), np.frombuffer(value[i], np.float32)) for i in order],
               rows["quality"].to_numpy()[order].astype(np.float32))


def score(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """doc_id and ``score``, from 0 to 1, of every document; higher means better.

    Null texts score as empty ones. Repeated rows give repeated scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                scores = shared.value.scores([features(t) for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double")
