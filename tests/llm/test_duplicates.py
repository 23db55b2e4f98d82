"""Exact and near duplicates against brute force on small tables."""

import hashlib
import re

import numpy as np
import xxhash

from orderwell.llm import exact_dedup, simhash
from orderwell.llm.components import smallest_linked

SCHEMA = "doc_id long, text string, size string, kept int"
PROSE = " ".join(f"word{i % 97} of{i * 7 % 89}" for i in range(300))
# made-up rows: copies that differ in white space, empty, null and repeated rows
ROWS = [(5, "One  day. Then\tanother.", "a", 1), (3, "One day. Then another.", "b", 2), (3, "One day. Then another.", "b", 2),
        (7, None, None, None), (6, "", "c", 0), (None, "", "c", 0), (8, " ", "d", 0), (9, PROSE, "e", 0),
        (2, PROSE.upper(), "f", 0), (1, "x" * 200_000, "g", 0), (4, "Only  one. ", "h", 0)]


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_exact_copies(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    found = exact_dedup.find_copies(docs).collect()
    texts = {re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in ROWS}
    assert len(found) == len(ROWS) and sum(r.kept for r in found) == len(texts)
    groups = {}
    for doc_id, text, *_ in ROWS:
        groups.setdefault(hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest(), []).append(doc_id)
    for r in found:
        ids = groups[r.text_sha256]
        assert (r.group_size, r.keep_id) == (len(ids), min(i for i in ids if i is not None))
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 3, 4, 6, 8, 9]
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_fingerprints_and_groups(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    prints = {r.doc_id: r for r in simhash.group_near_copies(docs).collect()}
    for doc_id, text, *_ in ROWS:
        assert prints[doc_id].fingerprint == f"{fingerprint(text):016x}"
    assert prints[9].component_id == prints[2].component_id == 2
    assert prints[7].component_id == 6 and prints[1].component_id == 1
    assert sorted(r.doc_id or 0 for r in simhash.drop_near_copies(docs).collect()) == [1, 2, 3, 4, 6]
    assert simhash.group_near_copies(docs.limit(0)).count() == 0


def test_one_near_copy_stays_whatever_the_ids(spark):
    other = " ".join(f"item{i % 83} at{i * 5 % 71}" for i in range(300))
    # made-up rows: near copies without an id, and an id that two texts share
    rows = [(None, PROSE), (None, PROSE.upper()), (None, PROSE.title()), (1, other), (2, other.upper()), (2, "Quite another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in simhash.drop_near_copies(docs).collect()]
    assert len(left) == 3 and (1, other) in left and (2, "Quite another text") in left
    assert [i for i, t in left if t.lower() == PROSE.lower()] == [None]


def dense_prints():
    random = np.random.default_rng(1)
    centres = random.integers(0, 1 << 62, 12).astype(np.uint64)
    rows = centres[random.integers(0, 12, 500)]
    for _ in range(4):
        rows = rows ^ np.where(random.random(500) < 0.7, np.uint64(1) << random.integers(0, 64, 500).astype(np.uint64), 0)
    return np.unique(rows)


def test_bit_sliced_pairs_match_brute_force():
    prints = dense_prints()
    np.random.default_rng(2).shuffle(prints)
    ends = np.repeat([len(prints) // 3, len(prints)], [len(prints) // 3, len(prints) - len(prints) // 3])
    for radius in (0, 3, 4, 7):
        found = [p for i, j in simhash.close_pairs(prints, ends, radius, at_once=50) for p in zip(i.tolist(), j.tolist())]
        assert len(found) == len(set(found))
        assert set(found) == {(i, j) for i in range(len(prints)) for j in range(i + 1, ends[i])
                              if int(prints[i] ^ prints[j]).bit_count() <= radius}


def test_large_buckets_in_parts_lose_no_link(spark):
    prints = dense_prints()
    root = np.arange(len(prints))
    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 4):
            root[root == max(root[i], root[j])] = min(root[i], root[j])
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "bits long")
    stars = {r.node: r.root for r in smallest_linked(simhash.links(table, 4, part_rows=20)).collect()}
    groups = {}
    for p, r in zip(prints.view(np.int64).tolist(), root.tolist()):
        groups.setdefault(r, set()).add(stars.get(p, p))
    assert all(len(g) == 1 for g in groups.values()) and len(set.union(*groups.values())) == len(groups)


def test_more_rows_take_finer_blocks_that_still_meet():
    for rows in (10, 10 ** 8, 10 ** 11):
        masks = simhash.block_masks(rows, 4)
        for bits in ([0, 13, 26, 39], [60, 61, 62, 63], [5, 20, 35, 50]):
            flipped = sum(1 << b for b in bits)
            assert any(not flipped & m for m in masks)


def test_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5)], "a long, b long")
    assert {r.node: r.root for r in smallest_linked(chain).collect()} == {**{i: 0 for i in range(1, 41)}, 101: 100}
