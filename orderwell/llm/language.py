"""Language of web pages by fusing independent evidence with Bayes' rule.

Four pieces of evidence are combined: how likely each language makes the words of
the page, the language its markup declares, the last label of its host name, and
the languages of the other pages on its host. The last three are learnt from the
pages themselves by grouped counts. A host with few pages leans on its parent
domain, and that on all pages.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.llm.joins import MAX_SENT, short_list

WORD_BUCKETS = 1 << 15
# Labelled texts of a language from which its word shares are counted, about.
MAX_FITTED = 20_000
# Words are not independent evidence: their log likelihood counts as that of so
# many words at most.
EFFECTIVE_WORDS = 50
# Pages of the level above that a host, suffix or declaration starts with.
PRIOR_PAGES = 4.0

# What a tag may begin with, and what then ends it together with its content.
ENDED_BY = ((re.compile(r"(?i)<script\b"), re.compile(r"(?i)</script\s*>")), (re.compile(r"(?i)<style\b"), re.compile(r"(?i)</style\s*>")),
            (re.compile("<!--"), re.compile("-->")), (re.compile("<"), re.compile(">")))
ENTITY = re.compile(r"&#?\w+;")
ROOT, DECLARED = re.compile(r"(?i)<html\b[^>]*"), re.compile(r"(?i)\blang\s*=\s*[\"']?([a-z]{2,3})")
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)"


def visible_text(html: str) -> str:
    """The page without tags, comments, scripts, styles and entities, in one pass.

    An opening without its end is looked for once; the later ones can't have one either.
    """
    parts, at, endless = [], 0, set()
    while (begin := html.find("<", at)) >= 0:
        parts.append(html[at:begin])
        at = begin + 1  # a lone bracket
        for opening, ending in ENDED_BY:
            if ending not in endless and opening.match(html, begin):
                if end := ending.search(html, begin):
                    at = end.end()
                    break
                endless.add(ending)
    return ENTITY.sub(" ", " ".join([*parts, html[at:]]))


def declared_language(html: str) -> str:
    """The language that the page's root element names, or an empty text."""
    root = ROOT.search(html)
    found = DECLARED.search(root[0]) if root else None
    return found[1].lower() if found else ""


@dataclass
class WordShares:
    languages: list[str]
    logs: np.ndarray  # word bucket by language

    def likelihood(self, text: str) -> np.ndarray:
        """Log likelihood of a text per language, for EFFECTIVE_WORDS words at most."""
        index = [zlib.crc32(w) % WORD_BUCKETS for w in text.lower().encode().split()]
        if not index:
            return np.zeros(len(self.languages))
        return self.logs[index].mean(0) * min(len(index), EFFECTIVE_WORDS)


def fit_words(texts: DataFrame, limit: int = MAX_FITTED) -> WordShares:
    """Word shares of every language in rows of (doc_id, text, lang).

    A language with more than ``limit`` texts is counted from about that many,
    drawn by a hash; its text with the smallest hash is always among them.
    """
    known = texts.where("lang is not null and text is not null").select(
        "text", "lang", F.xxhash64("doc_id", "text").alias("draw"))
    # one row per language
    sizes = F.broadcast(known.groupBy(F.col("lang").alias("of")).agg(F.count("*").alias("n"), F.min("draw").alias("least")))
    share = F.pmod("draw", F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = known.join(sizes, F.col("lang") == F.col("of")).where(
        (share * F.col("n") < limit) | (F.col("draw") == F.col("least")))
    words = (sample.select("lang", F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word"))
                   .where("word <> ''"))
    counts = words.groupBy("lang", (F.crc32("word") % WORD_BUCKETS).cast("int").alias("bucket")).count().toArrow()
    languages = sorted(set(counts["lang"].to_pylist()))
    table = np.full((WORD_BUCKETS, len(languages)), 0.5)
    column = np.searchsorted(languages, counts["lang"].to_pylist()) if languages else np.zeros(0, int)
    np.add.at(table, (counts["bucket"].to_numpy(), column), counts["count"].to_numpy())
    return WordShares(languages, np.log(table / table.sum(0)))


def text_evidence(pages: DataFrame, shares: WordShares) -> DataFrame:
    """page_id, declared language, host, parent domain, suffix and ``likelihood`` per language."""
    model = pages.sparkSession.sparkContext.broadcast(shares)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [html.as_py() or "" for html in batch.column(2)]
            rows = [model.value.likelihood(visible_text(html)).tolist() for html in pages]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(declared_language, pages), pa.string()), batch.column(1),
                 pa.array(rows, pa.list_(pa.float64()))], ["page_id", "declared", "host", "likelihood"])

    known = pages.select(F.col("page_id").cast("long"),
                         F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), HOST, 1)).alias("host"),
                         F.col("html").cast("string"))
    read = known.mapInArrow(run, "page_id long, declared string, host string, likelihood array<double>")
    return read.withColumns({"domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)})


def _speaks() -> Column:
    """Whether a page has words: without any, all languages are equally likely."""
    return F.array_max("likelihood") > F.array_min("likelihood")


def _votes(languages: list[str]) -> list[Column]:
    """Per language the number of pages whose text is most likely in it."""
    best = F.when(_speaks(), F.array_position("likelihood", F.array_max("likelihood")) - 1)
    return [F.count(F.when(best == k, 1)).cast("double").alias(f"n{k}") for k in range(len(languages))]


def identify(pages: DataFrame, shares: WordShares) -> DataFrame:
    """The most likely language of every page.

    Returns page_id, lang, probability, text_lang, declared and host. Pages
    without text have no text_lang, count for no host, and are judged by their markup
    and address; those without any evidence get the most common language. Null columns count as empty. Repeated
    rows give repeated results. Without languages to choose from lang is null.
    """
    names = F.array(*map(F.lit, shares.languages)) if shares.languages else F.array(F.lit(None).cast("string"))
    span = range(len(shares.languages))
    read = text_evidence(pages, shares).checkpoint()
    total = read.agg(F.array(*_votes(shares.languages)).alias("all")).first()["all"] if shares.languages else []
    size = sum(total) + len(total)
    base = F.array(*[F.lit((n + 1) / size) for n in total]) if total else F.array(F.lit(1.0))

    def votes(*keys: str) -> DataFrame:
        return read.groupBy(*keys).agg(*_votes(shares.languages), F.count_if(_speaks()).alias("n"))

    def share(k: int, above: Column) -> Column:
        return (F.col(f"n{k}") + PRIOR_PAGES * above[k]) / (F.col("n") + PRIOR_PAGES)

    domains = votes("domain").select(
        F.col("domain").alias("parent"), F.array(*[share(k, base) for k in span]).alias("parent_share"))
    hosts = votes("host", "domain").join(domains, F.col("domain") == F.col("parent")).select(
        F.col("host").alias("host_key"), F.array(*[share(k, F.col("parent_share")) for k in span]).alias("prior"))
    ratio = lambda key: votes(key).select(F.col(key).alias(f"{key}_key"), F.array(
        *[F.log(share(k, base) / base[k]) for k in span]).alias(f"{key}_ratio"))
    most = 8 * MAX_SENT // (8 + len(shares.languages))  # each row holds a number per language
    joined = read.join(short_list(hosts, most), F.col("host") == F.col("host_key"))
    joined = reduce(lambda df, key: df.join(short_list(ratio(key)), F.col(key) == F.col(f"{key}_key")), ("declared", "suffix"), joined)
    logs = F.array(*[F.col("likelihood")[k] + F.log(F.col("prior")[k]) + F.col("declared_ratio")[k]
                     + F.col("suffix_ratio")[k] for k in span])
    best = lambda values: names[(F.array_position(values, F.array_max(values)) - 1).cast("int")]
    weights = F.aggregate("logs", F.lit(0.0), lambda acc, v: acc + F.exp(v - F.array_max("logs")))
    return joined.withColumn("logs", logs).select(
        "page_id", best(F.col("logs")).alias("lang"), (1 / weights).alias("probability"),
        F.when(_speaks(), best(F.col("likelihood"))).alias("text_lang"), "declared", "host")
