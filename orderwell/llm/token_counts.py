"""Token counts of whole texts, without moving or storing any tokens.

White space always ends a token of this family of tokenizers, so the count of a
text is the sum of those of its words. A table with the lengths of frequent words
is sent to every task. Each Python worker encodes the other words as they come
and remembers the latest of them. No word is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderwell.llm.text import words

# Size of the table of frequent words: at most so many, of at most so many bytes.
FREQUENT = 50_000
LONGEST_WORD = 64
# Documents from which the frequent words are learnt, about. The table only saves
# time: counts are the same whatever it holds.
LEARNT_FROM = 20_000
# Words that a worker remembers.
REMEMBERED = 200_000


class Lengths(dict):
    """Token count by word: the frequent ones are given, the others encoded on demand."""

    def __init__(self, definition: str, frequent: dict[bytes, int] = {}):
        super().__init__(frequent)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remembered = lru_cache(REMEMBERED)(self.encoded)

    def encoded(self, word: bytes) -> int:
        return len(self.tokenizer.encode(word.decode(), add_special_tokens=False))

    def __missing__(self, word: bytes) -> int:
        return self.remembered(word) if len(word) <= LONGEST_WORD else self.encoded(word)

    def count(self, text: bytes) -> int:
        # splits at the white space of ASCII only; the tokenizer handles any other
        return sum(map(self.__getitem__, text.split()))


@lru_cache(2)
def worker_lengths(definition: str, table: tuple[tuple[bytes, int], ...]) -> Lengths:
    return Lengths(definition, dict(table))


def frequent_words(docs: DataFrame, most: int = FREQUENT, learnt_from: int = LEARNT_FROM) -> list[bytes]:
    """The most frequent words of about ``learnt_from`` documents, drawn by a hash.

    Sketches of the tasks are merged, so no words are shuffled for this either.
    """
    share = min(1.0, learnt_from / max(docs.count(), 1))
    drawn = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))
    found = drawn.select(F.explode(words(F.col("text"))).alias("word")).where(F.octet_length("word") <= LONGEST_WORD)
    top = found.agg(F.call_function("approx_top_k", "word", F.lit(most), F.lit(4 * most)).alias("top")).first()["top"]
    return [row["item"].encode() for row in top or []]


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every document.

    ``tokenizer`` is the path of a vocabulary file of the tokenizers library whose
    tokens never span white space; the Spark driver reads it. No special tokens are added, and
    their names inside a text count as the library counts them. Null texts are empty, and
    empty texts have no tokens. Repeated rows give repeated results, and an empty table none.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    lengths = Lengths(definition)
    table = tuple((word, lengths.encoded(word)) for word in frequent_words(docs))
    shared = docs.sparkSession.sparkContext.broadcast((definition, table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = worker_lengths(*shared.value)
        for batch in batches:
            texts = [(text.as_py() or "").encode() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(map(own.count, texts), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long")
