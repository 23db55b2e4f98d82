"""Jobs that apply the corpus operators to the tables of a folder.

Each job is a function of (spark, source_dir). ``source_dir`` holds the Parquet
tables ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html), ``conversations`` (conv_id, turn, role, text) and
``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.llm import (bpe, chat, classifier, collocations, exact_dedup, language, lexical_search, mixing,
                           personal_data, quality_rules, simhash, token_counts, warc)
from orderwell.sources.tables import shared_dir

TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
# Tokens that a training example holds.
CONTEXT = 2048
# Score from which a document counts as good.
GOOD_SCORE = 0.3


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and group of every document, to see which ones nearly repeat others."""
    return simhash.group_near_copies(_table(spark, source_dir, "documents"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data per document: counts by kind, and where it stands.

    ``base_sha256`` is a digest of the spans of the four kinds found by form, so
    that two runs can be compared; ``spans`` lists those of all kinds.
    """
    found = personal_data.find_personal_data(_table(spark, source_dir, "documents"))
    count = lambda kind: F.size(personal_data.of_kind(F.col("spans"), kind)).cast("long").alias(f"n_{kind}")
    base = personal_data.listed(personal_data.of_kind(F.col("spans"), *personal_data.BASE_KINDS))
    others = [kind for kind in personal_data.KINDS if kind not in personal_data.BASE_KINDS]
    return found.select("doc_id", *map(count, personal_data.BASE_KINDS), F.sha2(base, 256).alias("base_sha256"),
                        personal_data.listed(F.col("spans")).alias("spans"), *map(count, others),
                        F.size("spans").cast("long").alias("n_found"))


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, with digests of its tokens and of the text they decode to."""
    return bpe.round_trip(_table(spark, source_dir, "documents"), tokenizer_path())


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    trusted = quality_rules.trusted_sample(_table(spark, source_dir, "labels"))
    return quality_rules.judge(_table(spark, source_dir, "documents"), trusted).drop("text_key")


def chat_transcripts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every logged conversation at its full length, rendered once as a chat transcript."""
    return chat.collapse_snapshots(_table(spark, source_dir, "conversations"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learnt quality of every document, and whether it was held out from learning."""
    docs = _table(spark, source_dir, "documents")
    scored = classifier.score(docs, classifier.fit_on(docs, _table(spark, source_dir, "labels")))
    return scored.select("doc_id", (classifier.fold(F.col("doc_id")) == 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every page from its words, markup, address and host."""
    shares = language.fit_words(_table(spark, source_dir, "documents"))
    return language.identify(_table(spark, source_dir, "pages"), shares)


def web_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages in the shared folder, and list the records as read back from there."""
    folder = f"{shared_dir(spark)}/archives/{uuid.uuid4()}"
    return warc.read_archives(warc.write_archives(_table(spark, source_dir, "pages"), folder), folder)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    rows = mixing.measure(_table(spark, source_dir, "documents")).select(
        "doc.doc_id", "source", "size", "key", "slice").checkpoint()
    return mixing.copies(rows, mixing.plan_mix(rows)).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document the one that stays among those with the same text."""
    return exact_dedup.find_copies(_table(spark, source_dir, "documents"))


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of every language whose words belong together, strongest first."""
    return collocations.mine(_table(spark, source_dir, "documents"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, and whether it is too long for one training example."""
    counted = token_counts.count_tokens(_table(spark, source_dir, "documents"), tokenizer_path(WORD_TOKENIZER))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents most like each benchmark item, to see what a benchmark may have leaked into."""
    return lexical_search.search(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
