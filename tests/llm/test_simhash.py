"""Fingerprints bit by bit, and components against comparing every pair."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from paybatch.llm.components import smallest_reachable
from paybatch.llm.simhash import drop_near_copies, fingerprint, link_fingerprints, near_components, near_copies


def plain_fingerprint(text, n=3):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints, radius=3):
    best = dict(zip(ids, ids))
    changed = True
    pairs = [(a, b) for i, a in enumerate(ids) for j, b in enumerate(ids[:i])
             if (prints[i] ^ prints[j]).bit_count() <= radius]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(best[a], best[b])
            changed |= best[a] != low or best[b] != low
            best[a] = best[b] = low
    return best


@pytest.mark.parametrize("text", [None, "", " \n\t", "One", "one TWO", "Ä b c", "a b c d e f a b c\x0bd \xa0 x",
                                  "word " * 70_000 + "end"])
def test_fingerprint(text):
    assert fingerprint(text) == plain_fingerprint(text)


def clustered(rng, n):
    out = [rng.getrandbits(64) for _ in range(n // 4)]
    while len(out) < n:
        out.append(rng.choice(out) ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 6))))
    return list(dict.fromkeys(out))


def test_components_of_fingerprints_match_all_pairs(spark):
    prints = clustered(random.Random(3), 900)
    ids = random.Random(4).sample(range(10_000), len(prints))
    expected = plain_components(ids, prints)
    root = near_components(np.array(prints, dtype=np.uint64))
    groups = {}
    for i, r in zip(ids, root):
        groups.setdefault(r, []).append(i)
    assert {i: min(g) for g in groups.values() for i in g} == expected
    nodes = spark.createDataFrame(
        [(int(np.uint64(p).astype(np.int64)), i) for p, i in zip(prints, ids)], "fingerprint long, id long")
    found = {r.id: r.component for r in smallest_reachable(link_fingerprints(nodes)).collect()}
    assert {i: found.get(i, i) for i in ids} == expected


def test_chain_reaches_its_smallest_id(spark):
    links = spark.range(1, 300).selectExpr("id as a", "id - 1 as b")
    assert {r.component for r in smallest_reachable(links).collect()} == {0}


def test_near_copies_of_documents(spark):
    rng = random.Random(9)
    words = ["w%d" % i for i in range(400)]
    base = [" ".join(rng.choices(words, k=300)) for _ in range(6)]
    rows = [(i, base[i % 6] if i < 12 else base[i % 6] + f" tail{i}") for i in range(30)]
    rows += [(50, None), (51, ""), (52, "only two"), (53, "ONLY two")]
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in rows], "doc_id long, text string, id string, _dropped int")
    got = {r.doc_id: r for r in near_copies(docs).collect()}
    expected = plain_components([i for i, _ in rows], [plain_fingerprint(t) for _, t in rows])
    assert {i: r.component_id for i, r in got.items()} == expected
    assert all(got[i].fingerprint & (1 << 64) - 1 == plain_fingerprint(t) for i, t in rows)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())
    assert near_copies(docs.limit(0)).count() == 0


def test_drops_single_rows_where_ids_are_null_or_repeated(spark):
    a, b, c, d = ("red apples grow", "seven ships sail", "cold winter nights", "old books smell")
    rows = [(None, a), (1, a), (None, b), (None, b), (2, c), (3, c), (3, d), (4, "a b c"), (4, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [(r.doc_id, r.text) for r in drop_near_copies(docs).collect()]
    assert sorted(kept, key=lambda r: r[1]) == sorted(
        [(1, a), (None, b), (2, c), (3, d), (4, "a b c")], key=lambda r: r[1])


def test_copies_without_an_id_are_linked(spark):
    rng = random.Random(2)
    base = " ".join("w%d" % rng.randrange(400) for _ in range(3000))
    own = plain_fingerprint(base)
    near = [t for t in (base + f" tail{i}" * 20 for i in range(300)) if 0 < (plain_fingerprint(t) ^ own).bit_count() <= 3]
    rows = [(None, base), (None, "seven ships sail"), (7, near[0]), (3, near[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.component_id or 0) for r in near_copies(docs).collect()) == [0, 3, 3, 3]
