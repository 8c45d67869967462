"""Exact deduplication against a dictionary of normalised texts."""

from __future__ import annotations

import hashlib
import string
from collections import defaultdict

from paybatch.llm.exact_dedup import drop_copies, mark_copies

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

ROWS = [(1, "Same text"), (2, "same TEXT"), (3, "same text "), (4, None), (5, ""), (6, "École"),
        (7, "école"), (8, "École"), (9, "x" * 50_000), (10, "X" * 50_000), (11, "x" * 49_999)]
ROWS += [(i, "A very common text") for i in range(100, 400)]


def test_matches_grouping_by_normalised_text(spark):
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in ROWS], "doc_id long, text string, id string, content string")
    groups = defaultdict(list)
    for i, t in ROWS:
        groups[(t or "").translate(LOWER)].append(i)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    got = [tuple(r) for r in mark_copies(docs.repartition(7)).collect()]
    assert len(got) == len(ROWS) and set(got) == expected
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(ids) for ids in groups.values())


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    kept = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in mark_copies(docs).collect()}
    assert kept == {(None, 1, 2, False), (1, 1, 2, True), (None, None, 1, True)}
    assert mark_copies(docs.limit(0)).count() == 0


def test_drops_single_rows_where_ids_are_null_or_repeated(spark):
    rows = [(None, "a"), (1, "a"), (None, "b"), (None, "B"), (2, "c"), (3, "c"), (2, "d"), (4, "e"), (4, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [(r.doc_id, r.text.lower()) for r in drop_copies(docs).collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(1, "a"), (None, "b"), (3, "c"), (2, "d"), (4, "e")]
    assert drop_copies(docs.limit(0)).count() == 0
