"""Archives, page languages and chat transcripts on small made-up tables."""

import base64
import collections
import hashlib
import io
import math
import time
import zlib

from orderwell.llm import chat, language, warc

PAGES = [(1, "http://a.example.fr/x y", "<html lang='fr'>le la les un une</html>"), (2, None, "same"), (5, "u", "same"),
         (3, "u\nv", "same"), (4, "http://b.example.de/", None), (9, "", ""), (9, "", ""), (None, "w", "alone\r\n\r\n"),
         (7, "http://a.example.fr/z", "é" * 100_000)]


def test_archives_read_back(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    folder = str(tmp_path / "warc")
    rows = warc.read_archives(warc.write_archives(pages, folder), folder).collect()
    assert len(rows) == len(PAGES)
    payloads = {i: (h or "").encode() for i, _, h in PAGES}
    for r in rows:
        payload = payloads[r.page_id]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {r.page_id: r.refers_to for r in rows} == {1: None, 2: 5, 3: 5, 5: None, 4: 9, 9: None, None: None, 7: None}
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in rows)
    assert warc.write_archives(pages.limit(0), folder + "0").agg({"n_records": "sum"}).first()[0] in (None, 0)


def test_dictionary_leads_the_archive():
    records = [warc.record(i, f"http://h.example/{i}", f"<p>page {i * 37} with much in common</p>".encode(), None, False)
               for i in range(400)]
    out = io.BytesIO()
    assert warc.write_archive(records, out) == 400
    assert int.from_bytes(out.getvalue()[:4], "little") == warc.DICTIONARY_FRAME
    out.seek(0)
    assert [h["WARC-Page-ID"] for h, _ in warc.read_archive(out)] == [str(i) for i in range(400)]


def test_languages(spark):
    texts = spark.createDataFrame([(1, "the house and the river", "en"), (2, "le chat et la maison", "fr"), (3, None, "fr")],
                                  "doc_id long, text string, lang string")
    pages = spark.createDataFrame([
        (1, "http://x.example.fr/", "<html lang='fr'><p>le chat et la maison le chat</p>"), (2, "http://x.example.fr/b", ""),
        (3, "http://y.example.com/", "<script>le la</script><b>the river and the house</b>"), (None, None, None)],
        "page_id long, url string, html string")
    found = {r.page_id: r for r in language.identify(pages, language.fit_words(texts)).collect()}
    assert len(found) == 4 and found[1].lang == "fr" and found[3].lang == "en"
    assert found[1].declared == "fr" and found[1].host == "x.example.fr"
    assert all(0 < r.probability <= 1 for r in found.values())
    assert language.identify(pages.limit(0), language.fit_words(texts)).count() == 0


def test_rare_language_is_among_the_choices(spark):
    rows = [(i, f"the house and the river {i}", "en") for i in range(2000)] + [(None, "talo ja joki", "fi")]
    shares = language.fit_words(spark.createDataFrame(rows, "doc_id long, text string, lang string"), limit=20)
    assert shares.languages == ["en", "fi"]
    page = spark.createDataFrame([(1, "http://x.example/", "talo ja joki ja talo")], "page_id long, url string, html string")
    assert language.identify(page, shares).first().lang == "fi"


def test_snapshots_collapse(spark):
    talk = [("user", "Hi"), ("assistant", "Hello"), ("user", None), (None, "Yes")]  # invented turns
    rows = [(c, t, *talk[t]) for c, n in ((1, 2), (2, 4), (3, 3), (4, 4)) for t in range(n)]
    rows += [(5, 0, "user", "Hi"), (5, 0, "user", "Hi"), (5, 1, "assistant", "Other"), (None, None, "user", "Alone")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.collapse_snapshots(turns).collect()}
    assert {c: (r.n_turns, r.n_snapshots) for c, r in found.items()} == {2: (4, 2), 5: (2, 1), None: (1, 1)}
    assert found[5].chat == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nOther<|im_end|>"
    assert chat.collapse_snapshots(turns.limit(0)).count() == 0


def test_turns_without_a_conversation_stay_apart(spark):
    rows = [(None, 0, "user", "One"), (None, 1, "user", "Two"), (None, 1, "user", "Two"), (1, 0, "user", "Three")]  # invented turns
    found = chat.collapse_snapshots(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.chat.split("\n")[1], r.n_turns) for r in found) == [(f"{t}<|im_end|>", 1) for t in ("One", "Three", "Two")]


def plain_languages(texts, pages):
    """{page_id: (lang, probability)} by the same evidence, computed page by page; pages are (id, host, declared, words)."""
    langs = sorted({lang for _, lang in texts})
    shares = {}
    for lang in langs:
        counts = collections.Counter(zlib.crc32(w.encode()) % language.WORD_BUCKETS for t, of in texts if of == lang for w in t.split())
        total = sum(counts.values()) + 0.5 * (language.WORD_BUCKETS - len(counts)) + 0.5 * len(counts)
        shares[lang] = lambda b, c=counts, n=total: math.log((c[b] + 0.5) / n)
    likely = {}
    for i, _, _, words in pages:
        logs = [[shares[g](zlib.crc32(w.encode()) % language.WORD_BUCKETS) for w in words] for g in langs]
        likely[i] = [sum(v) / len(v) * min(len(v), language.EFFECTIVE_WORDS) if v else 0.0 for v in logs]
    vote = {i: v.index(max(v)) for i, v in likely.items() if max(v) > min(v)}
    count = lambda chosen, k: sum(vote.get(i) == k for i in chosen)
    size = len(vote) + len(langs)
    base = [(count(likely, k) + 1) / size for k in range(len(langs))]

    def share(same, k, above):
        chosen = [p[0] for p in pages if same(p)]
        return (count(chosen, k) + language.PRIOR_PAGES * above) / (sum(i in vote for i in chosen) + language.PRIOR_PAGES)

    found = {}
    for i, host, declared, _ in pages:
        logs = []
        for k in range(len(langs)):
            parent = share(lambda p: p[1].split(".")[-2:] == host.split(".")[-2:], k, base[k])
            own = share(lambda p: p[1] == host, k, parent)
            logs.append(likely[i][k] + math.log(own) + math.log(share(lambda p: p[2] == declared, k, base[k]) / base[k])
                        + math.log(share(lambda p: p[1].split(".")[-1] == host.split(".")[-1], k, base[k]) / base[k]))
        best = max(logs)
        found[i] = langs[logs.index(best)], 1 / sum(math.exp(v - best) for v in logs)
    return found


def test_fused_evidence_equals_plain_version(spark):
    texts = [("the house and the river", "en"), ("le chat et la maison", "fr"), ("das haus und der fluss", "de")]
    words = ["le chat et la maison", "the river", "", "das haus the", "la maison"]
    pages = [(k, f"h{k % 4}.{'ab'[k % 2]}.{['fr', 'com'][k % 3 == 0]}", ["", "fr", "en"][k % 3], words[k * 7 % 5].split()) for k in range(40)]
    # a host with one French page and five empty ones
    pages += [(100, "lone.c.fr", "", "le chat et la maison".split())] + [(101 + k, "lone.c.fr", "", []) for k in range(5)]
    table = spark.createDataFrame([(i, f"https://{host}/p", f"<html {f'lang={d}' if d else ''}><p>{' '.join(w)}</p>", 0.5, 3)
                                   for i, host, d, w in pages], "page_id long, url string, html string, likelihood double, n int")
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(texts)], "doc_id long, text string, lang string")
    found = {r.page_id: r for r in language.identify(table, language.fit_words(docs)).collect()}
    for i, (lang, probability) in plain_languages(texts, pages).items():
        assert math.isclose(found[i].probability, probability, rel_tol=1e-9) and (found[i].lang == lang or probability < 0.51)
    assert {found[i].lang for i in range(101, 106)} == {"fr"} and found[101].text_lang is None


def test_malformed_pages_take_no_longer():
    begin = time.perf_counter()
    for part in ("<!--", "<script>", "<", "<html ", "&a", "</script", "<a <!-- b"):
        page = part * (1_000_000 // len(part))
        language.visible_text(page), language.declared_language(page)
    assert time.perf_counter() - begin < 7
    assert language.visible_text("a<b>c</b><!-- x > y -->d<script>if (a<b) e</script>f&amp;g <h").split() == list("acdfg") + ["h"]
    assert language.declared_language('<!doctype html><HTML class="x" lang="Fr-ca"><p lang=en>') == "fr"


def test_many_equal_conversations(spark):
    turns = [(c, t, "user", f"turn {t}") for c in range(300) for t in range(1 + c % 3)]  # invented turns
    found = chat.collapse_snapshots(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.conv_id, r.n_turns, r.n_snapshots) for r in found] == [(2, 3, 100)]
