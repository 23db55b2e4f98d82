"""Mixing, quality rules, tokens, personal data and scores on small tables."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderwell.llm import bpe, classifier, mixing, personal_data, quality_rules
from orderwell.llm.text import words

# made-up texts: odd white space, repeated windows, special tokens, no spaces, other scripts
TEXTS = [None, "", " \n ", "a b c a b c a b c", "a a a a", "x\ny\nx\n \nx", "it's <|endoftext|> here<|endoftext|>",
         "漢字かな交じり文" * 400, "tab\tand  two spaces   here " * 90, "no-spaces" * 300, "# a | b & c\r\n1 2 3",
         " ".join(f"The {i} quick foxes, don't jump." for i in range(500))]


def table(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, i % 3) for i, t in enumerate(texts)], "doc_id long, text string, size int")


def test_tokens_equal_those_of_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    for r in bpe.encode(table(spark), path).collect():
        assert r.exact and r.ids == plain.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids


def test_shared_passage_is_encoded_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        codec = bpe.Codec(file.read())
    draw = random.Random(3)
    passage = " ".join(str(draw.random()) for _ in range(2000))
    codec.encode("One beginning. " + passage)
    known = len(codec.known)
    codec.encode("Quite another beginning. " + passage)
    assert known > 10 and len(codec.known) <= known + 3


def test_statistics_match_brute_force(spark):
    for r in quality_rules.statistics(table(spark)).collect():
        text = TEXTS[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_windows_of_equal_hash_are_told_apart(spark, monkeypatch):
    # with a hash of one bit half of all windows look alike
    monkeypatch.setattr(quality_rules, "SURE_PLACES", 0)
    hashed = quality_rules.F.xxhash64
    monkeypatch.setattr(quality_rules.F, "xxhash64", lambda *c: F.shiftleft(hashed(*c).bitwiseAND(F.lit(1)), 40))
    text = " ".join(f"w{i}" for i in range(300))
    assert quality_rules.statistics(table(spark, [text])).first().n_repeat_words == 0


def test_longer_ngrams_add_runs_of_words(spark):
    rows = table(spark, ["a b a b", "a", None]).select("doc_id", quality_rules.ngrams(words(F.col("text")), 3).alias("n"))
    found = {r.doc_id: r.n for r in rows.collect()}
    assert [len(found[i]) for i in range(3)] == [4 + 3 + 2, 1, 0] and len(set(found[0])) == 2 + 2 + 2


def test_rules_keep_trusted_language_and_reject_junk(spark):
    draw = random.Random(1)
    clean = [" ".join(draw.choice("the of and to in house river light stone").strip() + draw.choice(
        ["tree", "bird", "wind", "road"]) for _ in range(120)) for _ in range(60)]
    junk = [" ".join(f"{draw.choice('abcdef')}{draw.choice('abcdef')}{draw.choice('xyz')}*** |" for _ in range(80)) for _ in range(8)]
    docs = table(spark, clean + junk + [None])
    trusted = docs.where("doc_id < 40").select("doc_id")
    kept = {r.doc_id for r in quality_rules.keep_good(docs, trusted).collect()}
    assert kept == set(range(60))
    assert quality_rules.keep_good(docs.limit(0), trusted).columns == docs.columns


def test_rules_reject_recurring_phrases_of_ordinary_words(spark):
    draw = random.Random(6)
    common = [a + b for a in ("tree", "bird", "wind", "road", "lake") for b in ("s", "land", "side", "way", "house", "light")]
    clean = [" ".join(draw.choices(common, k=150)) for _ in range(200)]
    # made-up spam: fixed phrases, none twice in a document
    phrases = [" ".join(draw.sample(common, 10)) for _ in range(12)]
    spam = [" ".join(draw.sample(phrases, 8)) for _ in range(40)]
    docs = table(spark, clean + spam)
    kept = {r.doc_id for r in quality_rules.keep_good(docs, docs.where("doc_id < 150").select("doc_id")).collect()}
    assert kept == set(range(200))


def test_mix_reaches_targets_and_repeats_itself(spark):
    draw = random.Random(2)
    rows = [(i, " ".join("w" * draw.randint(1, 30)), draw.choice(["a", "a", "a", "b", "c", None]), i) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (None, None, "d", 1)], "doc_id long, text string, source string, key long")
    slim = mixing.measure(docs).select("source", "size", "key", "slice")
    plan = {r.mix_source: r for r in mixing.plan_mix(slim).collect()}
    size = {s: sum(len(t.split()) for _, t, x, _ in rows if x == s) for s in ("a", "b", "c", None)} | {"d": 0}
    # share out step by step: what a source can't take goes to the others
    weight, target, left = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2])), {}, float(sum(size.values()))
    while True:
        rate = left / sum(w for s, w in weight.items() if s not in target)
        full = [s for s in weight if s not in target and rate * weight[s] > 3 * size[s]]
        if not full:
            break
        target |= {s: 3.0 * size[s] for s in full}
        left -= sum(3 * size[s] for s in full)
    target |= {s: rate * w for s, w in weight.items() if s not in target}
    mixed = mixing.mix(docs)
    taken = Counter()
    for r in mixed.collect():
        taken[r.source] += len((r.text or "").split())
    for source, goal in target.items():
        assert plan[source].target == pytest.approx(goal)
        assert abs(taken[source] - goal) <= 30
    assert mixed.columns == docs.columns and mixed.exceptAll(mixing.mix(docs.repartition(7))).count() == 0
    assert mixing.mix(docs.limit(0)).count() == 0


def by_patterns(text):
    """Personal data of the four base kinds by plain regular expressions."""
    found = [(m.start(), "email", m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), "ip", m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"\D", "", m[0])
        if 14 <= len(digits) <= 19 and personal_data.luhn(digits):
            found.append((m.start(), "card", m.end()))
    found += [(m.start(), "phone", m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 10 <= len(re.sub(r"\D", "", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], personal_data.KINDS.index(s[1])))


def test_base_spans_match_patterns(spark):
    draw = random.Random(4)
    # invented values and their fragments, glued together at random
    parts = ["a.b@c.de", "@", ".", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 123-4567",
             "+", "-", " ", "é", "12", "x@y", "0.0", "user%40@mail-1.example.com."]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(3000)]
    for text in texts:
        assert [s for s in personal_data.spans(text) if s[1] in personal_data.BASE_KINDS] == by_patterns(text), text
    assert all(r.spans == [] for r in personal_data.find_personal_data(table(spark, [None, "", "plain"])).collect())


def test_announced_identifiers_and_logins():
    text = "Account no. 12345678, see https://me:secret@host.example/x. An account of 2 days."  # made-up values
    assert [(k, text[a:b]) for a, k, b in personal_data.spans(text) if k not in personal_data.BASE_KINDS] == [
        ("account", "12345678"), ("login", "me:secret@host.example")]
    assert luhn_check("4111111111111111") and not luhn_check("4111111111111112")


def test_identifiers_end_where_their_form_does():
    # invented identifiers; the IBANs are those that format descriptions show
    for text, values in {
            "SSN 123-45-6789 was lost by the clerk last week": ["123-45-6789"],
            "Account number: 12345678 and acct 98765432 are closed": ["12345678", "98765432"],
            "\u0130 User ID 1234567, Customer ID: AB123456, tAx iD 12 345 678 x": ["1234567", "AB123456", "12 345 678"],
            "IBAN GB82 WEST 1234 5698 7654 32 is theirs, iban: DE89370400440532013000, IBAN NO93 8601 1117 947.": [
                "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "NO93 8601 1117 947"],
            "IBAN DE88370400440532013000, SSN 000-12-3456, ssn 123-00-4567": []}.items():
        assert [text[a:b] for a, k, b in personal_data.spans(text) if k == "account"] == values


def test_secrets():
    # made-up keys
    key = "-----BEGIN RSA PRIVATE KEY-----\nMIIabc+/12==\n-----END RSA PRIVATE KEY-----"
    text = f'api_token = "0a1b2c3d4e5f6071", password: Tr0ub4dor-and-33-x, token of love, token = aaaaaaaaaaaaaaaaaaaa {key} SECRET=short1'
    assert [text[a:b] for a, k, b in personal_data.spans(text) if k == "secret"] == ["0a1b2c3d4e5f6071", "Tr0ub4dor-and-33-x", key]
    assert personal_data.spans("token=" * 200_000) == []


luhn_check = personal_data.luhn


def test_pair_identity_equals_the_sum_over_pairs():
    draw = np.random.default_rng(5)
    machine = classifier.FactorisationMachine(0.3, draw.normal(size=classifier.N_FEATURES),
                                              draw.normal(size=(classifier.N_FEATURES, 4)))
    rows = [classifier.features(t) for t in TEXTS]
    for (index, value), raw in zip(rows, machine.raw(*classifier.stacked(rows))[0]):
        x, v = value.astype(float), machine.vectors[index]
        pairs = sum(v[i] @ v[j] * x[i] * x[j] for i in range(min(len(x), 80)) for j in range(i)) if len(x) <= 80 else None
        assert pairs is None or raw == pytest.approx(0.3 + machine.weights[index] @ x + pairs, rel=1e-4)


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    scored = classifier.score(docs, classifier.fit_on(docs, labels)).join(labels, "doc_id")
    rows = scored.where(classifier.fold(F.col("doc_id")) == 0).collect()
    assert sum((r.score >= 0.3) == (r.quality == 1) for r in rows) >= 0.9 * len(rows)
    assert all(0 <= r.score <= 1 for r in classifier.score(table(spark), classifier.fit_on(docs, labels.limit(0))).collect())


def test_slices_stay_narrow_for_light_texts(spark):
    docs = spark.range(200_000).select(F.col("id").alias("doc_id"), F.lit("# # word").alias("text"), F.lit("code").alias("source"))
    largest = mixing.measure(docs).groupBy("slice").count().agg(F.max("count")).first()[0]
    assert largest < 200


def test_scores_with_clashing_columns(spark):
    docs = spark.createDataFrame([(i, "good house " * 9 if i % 2 else "### xq zz " * 9, 7, 1) for i in range(60)] + [(None, None, 7, 1)],
                                 "doc_id long, text string, quality int, fit_id int")
    labels = docs.where("doc_id is not null").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    scored = {r.doc_id: r.score for r in classifier.score(docs, classifier.fit_on(docs, labels)).collect()}
    assert len(scored) == 61 and scored[1] > scored[2]
