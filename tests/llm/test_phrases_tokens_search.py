"""Collocations, token counts and lexical search against plain versions, on small tables made for the tests."""

import heapq
import math
import os
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from orderwell.llm import collocations, jobs, lexical_search, token_counts

SCHEMA = "doc_id long, text string, lang string, n long, f string, w1 int"


def sql_result(rows):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, lang VARCHAR)")
    if rows:
        con.executemany("INSERT INTO documents VALUES (?, ?, ?)", [r[:3] for r in rows])
    return sorted(con.execute(collocations.COLLOCATIONS_SQL).fetchall())


def test_collocations_match_sql(spark):
    rows = [(k, f"New York City, the Café au lait\nthe the the {'red' if k % 3 else 'blue'} fox. new\tyork", lang, 0, "x", 1)
            for k, lang in enumerate(["en", None, "und", "en", "fr"] * 9)]
    rows += [(100, None, "en", 0, "x", 1), (101, "", None, 0, "x", 1), (102, " .. ; ", "de", 0, "x", 1), rows[0], rows[0],
             (103, "É à " * 60_000, "fr", 0, "x", 1), (104, "x" * 300_000, "fr", 0, "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted(map(tuple, collocations.mine(docs).collect()))
    assert found == sql_result(rows) and len(found) > 10
    assert not any(r[2] == "new york" for r in found if r[0] == "de")
    assert collocations.mine(docs.limit(0)).count() == 0


def test_phrase_inside_a_longer_one_goes(spark):
    rows = [(k, "salt lake city" if k < 12 else "salt lake", "en", 0, "", 0) for k in range(23)]
    found = {r.phrase: r for r in collocations.mine(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {"salt lake city"}  # 12 of the 23 occurrences of "salt lake"
    top = found["salt lake city"]
    assert (top.a, top.l, top.r, top.n, top.score, top["rank"]) == (12, 23, 12, 58, 12 * 10**6 // 23, 1)


def test_collocations_of_sample_match_sql(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        path = f"{data_dir}/{folder}"
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS FROM '{path}/documents.parquet'")
        found = sorted(map(tuple, jobs.phrase_collocations(spark, path).collect()))
        assert found == sorted(con.execute(collocations.COLLOCATIONS_SQL).fetchall())


TEXTS = [None, "", "  \n", "It's an Example, isn't it? 12345", "Ünïcode space　here ́x é Å", "a\x1cb\x1fc\x85d\x00e f",
         "<|endoftext|> a<|startoftext|>b <|endof text|>", "日本語のテキスト 🙂👍🏽", "word" * 5000, "many words " * 20_000, "İstanbul ΣΑΣ ß"]


@pytest.fixture(scope="module")
def tokenizer():
    loaded = Tokenizer.from_file(jobs.tokenizer_path(jobs.WORD_TOKENIZER))
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def test_token_counts_equal_the_tokenizer(spark, tokenizer):
    rows = [(k, t, "en", 1, "f", 2) for k, t in enumerate(TEXTS)] + [(0, TEXTS[3], "en", 1, "f", 2), (None, "x", None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = token_counts.count_tokens(docs, jobs.tokenizer_path(jobs.WORD_TOKENIZER)).collect()
    expected = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t, *_ in rows]
    order = lambda row: (row[0] is None, row)
    assert sorted(map(tuple, found), key=order) == sorted(expected, key=order)
    assert token_counts.count_tokens(docs.limit(0), jobs.tokenizer_path(jobs.WORD_TOKENIZER)).count() == 0


def test_document_tokens_job(spark, tokenizer, data_dir):
    path = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()
    expected = []
    for r in docs:
        n = len(tokenizer.encode(r.text or "", add_special_tokens=False))
        expected.append((r.doc_id, len((r.text or "").encode()), n, n > 2048))
    out = jobs.document_tokens(spark, path)
    assert out.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert sorted(map(tuple, out.collect())) == sorted(expected)


def plain_search(docs, items, top=10):
    """Ranking computed document by document; docs are (doc_id, text), items (item_id, text)."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}
    split = lambda text: [t.translate(lower) for t in term.findall(text or "")]
    counted = [(i, Counter(split(t))) for i, t in docs]
    total, words = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counted:
            m = 25 + 75 * sum(c.values()) * total // max(words, 1)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in split(text) if c[t])
            if score > 0:
                scored.append((-score, i if i is not None else 1 << 63))
        out += [(item, rank, None if i == 1 << 63 else i, -score)
                for rank, (score, i) in enumerate(heapq.nsmallest(top, scored), 1)]
    return sorted(out, key=str)


def test_search_equals_plain_ranking(spark):
    docs = [(k, f"Term{k % 7} term{k % 5} common WORD{k % 3}_x café{k % 2}", "en", 1, "f", 2) for k in range(700)]
    docs += [(900, None, "en", 1, "f", 2), (901, "", "en", 1, "f", 2), (902, "term1 " * 50_000, "en", 1, "f", 2),
             docs[3], docs[3], (None, "term1 term2 rare", None, None, None, None)]
    items = [(1, "term1 café1 term1"), (2, "rare thing"), (3, None), (4, "?!"), (5, "Common"), (None, "word2 x")]
    items += [(10 + k, f"term{k % 7} word{k % 3}") for k in range(40)]  # more than one tile
    table = spark.createDataFrame(items + items[:1], "item_id long, text string")
    expected = plain_search([d[:2] for d in docs], items)
    found = lexical_search.search(spark.createDataFrame(docs, SCHEMA).repartition(5), table)
    assert sorted(map(tuple, found.collect()), key=str) == expected
    in_passes = lexical_search.search(spark.createDataFrame(docs, SCHEMA), table, pass_bytes=150)
    assert sorted(map(tuple, in_passes.collect()), key=str) == expected
    assert lexical_search.search(spark.createDataFrame(docs, SCHEMA).limit(0), table).count() == 0
    assert lexical_search.search(spark.createDataFrame(docs, SCHEMA), table.limit(0)).count() == 0


def test_heavily_repeated_terms_stay_exact():
    weights = np.array([[30_000 * 1_000_000, 1], [7, 0]])
    parts = lexical_search.exact_parts(weights)
    assert len(parts) > 1 and (sum(p.astype(np.int64) for p in parts) == weights).all()
    assert all(p.sum(0).max() * lexical_search.IMPACT_LIMIT <= 2**53 for p in parts)


def test_benchmark_matches_job(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    rows = lambda name: list(map(tuple, spark.read.parquet(f"{path}/{name}.parquet").select(
        "doc_id" if name == "documents" else "item_id", "text").collect()))
    out = jobs.benchmark_matches(spark, path)
    assert out.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, out.collect()), key=str) == plain_search(rows("documents"), dict.fromkeys(rows("benchmark")))
