"""Corpus jobs against plain Python on odd rows, and the pipeline's stages on planted copies."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from orderwell.llm import jobs

SPACE, WORD = re.compile(r"[\x20\x09-\x0D]+"), re.compile(r"[^\x20\x09-\x0D]+")
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


def result(frame, columns):
    assert frame.columns[:len(columns)] == columns
    return frame.select(*columns).collect()


def test_near_duplicates(spark, folder, texts):
    found = {r.doc_id: r for r in result(jobs.near_duplicates(spark, folder), ["doc_id", "fingerprint", "component_id"])}
    prints = {}
    for i, text in texts:
        words = WORD.findall(text.translate({c: c + 32 for c in range(65, 91)}))
        runs = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for i in sorted(prints):  # small enough to compare all pairs
        for j in sorted(prints):
            if i < j and (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_personal_data(spark, folder, texts):
    columns = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    kinds = ["email", "ip", "card", "phone"]

    def luhn(digits):
        return sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(map(int, reversed(digits)))) % 10 == 0

    forms = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[ -]", "", m)) <= 19 and luhn(d)),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    found = {r.doc_id: r for r in result(jobs.personal_data_spans(spark, folder), columns)}
    for i, text in texts:
        spans = sorted((m.start(), k, m.end()) for k, kind in enumerate(kinds)
                       for m in re.finditer(forms[kind][0], text) if forms[kind][1](m[0]))
        base = [f"{kinds[k]}:{a}:{b}" for a, k, b in spans]
        counts = Counter(k for _, k, _ in spans)
        assert tuple(found[i])[1:6] == (*(counts[k] for k in range(4)), sha(",".join(base)))
        assert [s for s in found[i].spans.split(",") if s.split(":")[0] in kinds] == base


def test_token_round_trip(spark, folder, texts):
    plain = Tokenizer.from_file(jobs.tokenizer_path())
    found = {r.doc_id: tuple(r)[1:] for r in result(jobs.token_round_trip(spark, folder), ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])}
    for i, text in texts:
        ids = plain.encode(text, add_special_tokens=False).ids
        assert found[i] == (len(ids), sha(",".join(map(str, ids))), sha(plain.decode(ids, skip_special_tokens=False)))


def test_quality_verdicts(spark, folder, texts):
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    found = {r.doc_id: r for r in jobs.quality_verdicts(spark, folder).select(*columns).collect()}
    for i, text in texts:
        words = WORD.findall(text)
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = len({k + d for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for d in range(3)})
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        assert tuple(found[i])[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                        len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and found[i].kept)


def test_quality_scores(spark, folder, texts):
    found = result(jobs.quality_scores(spark, folder), ["doc_id", "held_out", "score", "predicted"])
    assert len(found) == len(texts)
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)


def test_source_mix(spark, folder, texts):
    frame = jobs.source_mix(spark, folder)
    rows = {r.doc_id: r for r in frame.select("doc_id", "source", "size", "source_size", "target", "taken").collect()}
    sizes = {i: len(WORD.findall(t)) for i, t in texts}
    assert {i: r["size"] for i, r in rows.items()} == sizes
    total, taken = defaultdict(int), defaultdict(int)
    for r in rows.values():
        total[r.source] += r["size"]
        taken[r.source] += r.taken
        assert r.taken <= 3 * r["size"]
    names = sorted((s for s in total if s is not None)) + ([None] if None in total else [])
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, open_, left = {}, set(names), sum(total.values())
    while True:  # excess is shared again until no source is above its limit
        rate = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if rate * weight[s] > 3 * total[s]}
        target.update({s: 3.0 * total[s] if s in above else rate * weight[s] for s in open_})
        if not above:
            break
        open_ -= above
        left -= sum(3 * total[s] for s in above)
    for r in rows.values():
        assert r.source_size == total[r.source] and r.target == pytest.approx(target[r.source])
        assert abs(taken[r.source] - r.target) <= max(x["size"] for x in rows.values() if x.source == r.source)
    again = {r.doc_id: r.taken for r in jobs.source_mix(spark, folder).collect()}
    assert again == {i: r.taken for i, r in rows.items()}


def test_exact_duplicates(spark, folder, texts):
    found = {r.doc_id: tuple(r)[1:] for r in result(
        jobs.exact_duplicates(spark, folder), ["doc_id", "keep_id", "group_size", "kept", "text_sha256"])}
    same = defaultdict(list)
    for i, text in texts:
        same[sha(SPACE.sub(" ", text))].append(i)
    assert found == {i: (min(ids), len(ids), i == min(ids), digest) for digest, ids in same.items() for i in ids}


def test_pipeline_stages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    words = [f"{a}{b}" for a in ("stone", "river", "house", "light") for b in ("man", "side", "work", "way", "land")]
    text = " ".join(words[k * k % 19] + str(k % 7) for k in range(400))
    # made-up copies: two equal but for white space, one with a changed last word, and one text of its own
    rows = [(1, text), (2, text.replace(" ", "  ")), (3, text + " end"), (4, " ".join(reversed(text.split()))), (None, text)]
    planted = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], docs.schema)
    exact = stages["exact dedup"](spark, planted, folder)
    assert exact.columns == docs.columns and sorted(r.doc_id for r in exact.collect()) == [1, 3, 4]
    near = stages["near dedup"](spark, exact, folder)
    assert near.columns == docs.columns and sorted(r.doc_id for r in near.collect()) == [1, 4]
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.count() > 0 and tokens.where("not exact").count() == 0
    assert {r.doc_id for r in tokens.collect()} <= {r.doc_id for r in docs.collect()}
