"""Line deduplication against plain counting, and the index under insertions and deletions."""

from __future__ import annotations

import random
import string
from collections import defaultdict

import numpy as np

from paybatch.llm import cuckoo
from paybatch.llm.line_dedup import add_documents, build_index, delete_documents, drop_repeated_lines

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, id string, line string"


def make_docs():
    rng = random.Random(5)
    shared = [f"Shared line number {i} with Ä and enough characters to count" for i in range(12)]
    shared += ["short line", "x" * 39, "y" * 40]
    docs = {}
    for i in range(60):
        lines = [f"own line {i} {k} " + "z" * rng.randrange(60) for k in range(rng.randrange(4))]
        for s in rng.sample(shared, rng.randrange(8)):
            lines.append(rng.choice([s, s.upper(), f" \t{s}\r", s]))
        rng.shuffle(lines)
        docs[i] = "\n".join(lines)
    docs[100], docs[101], docs[102] = None, "", "\n\n" + shared[0] + "\n" + shared[0] + "\n"
    docs[103] = "w" * 200_000 + "\n" + shared[1]
    return docs


def expected(docs, least=5):
    where = defaultdict(set)
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    for i, t in docs.items():
        for line in (t or "").split("\n"):
            where[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= 40 and len(where[key(line)]) >= least and max(where[key(line)]) != i
    out = {}
    for i, t in docs.items():
        lines = (t or "").split("\n")
        kept = [line for line in lines if not gone(i, line)]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def frame(spark, docs):
    return spark.createDataFrame([(i, t, "a", "b") for i, t in docs.items()], SCHEMA)


def cleaned(docs, index):
    return {r.doc_id: (r.n_lines, r.n_dropped, r.clean_text) for r in drop_repeated_lines(docs, index).collect()}


def test_insert_and_delete_match_counting_afresh(spark):
    docs = make_docs()
    first = {i: t for i, t in docs.items() if i % 3}
    index = build_index(frame(spark, first))
    assert cleaned(frame(spark, first), index) == expected(first)
    grown = add_documents(index, frame(spark, {i: t for i, t in docs.items() if i % 3 == 0}))
    assert cleaned(frame(spark, docs), grown) == expected(docs)
    left = {i: t for i, t in docs.items() if i % 4}
    shrunk = delete_documents(grown, frame(spark, {i: t for i, t in docs.items() if i % 4 == 0}))
    assert cleaned(frame(spark, left), shrunk) == expected(left)


def test_long_texts_and_rows_with_one_id(spark):
    lines = [f"line {i} of a text that several documents hold in full" for i in range(20_000)]
    rows = [(i, "\n".join(lines)) for i in range(6)] + [(0, "short\n" + lines[5] + "\nlast"), (None, lines[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.n_lines): (r.n_dropped, r.clean_text) for r in drop_repeated_lines(docs, build_index(docs)).collect()}
    assert got == {(i, 20_000): (20_000, "") for i in range(5)} | {
        (5, 20_000): (0, rows[5][1]), (0, 3): (1, "short\nlast"), (None, 1): (0, lines[5])}


def test_empty_table(spark):
    none = frame(spark, {1: "a"}).limit(0)
    assert drop_repeated_lines(none, build_index(none)).count() == 0


def test_filter_has_no_false_denials_and_forgets_deleted():
    rng = np.random.default_rng(1)
    keys = rng.integers(-2**63, 2**63 - 1, 60_000)
    table = cuckoo.new_table(50_000)
    assert cuckoo.insert(table, keys[:50_000])
    assert cuckoo.contains(table, keys[:50_000]).all()
    assert cuckoo.contains(table, keys[50_000:]).mean() < 0.01
    cuckoo.delete(table, keys[:25_000])
    assert cuckoo.contains(table, keys[25_000:50_000]).all()
    assert cuckoo.contains(table, keys[:25_000]).mean() < 0.01
    assert np.count_nonzero(table) == 25_000
