"""Paragraph fingerprints against plain counting of paragraphs, on texts made up here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from cinelytics.llm import paragraph_sketch as ps


def invented_texts() -> list[str | None]:
    pick = random.Random(8)
    words = ["mill", "river", "boat", "é", "日本", "stone"]
    line = lambda: " ".join(pick.choice(words) for _ in range(pick.randint(1, 9))) + pick.choice([".", "\n", "! ", "?\n\n"])
    texts = ["".join(line() for _ in range(pick.randint(1, 60))) for _ in range(40)]
    return [*texts, None, "", "\n\n", "x" * 5000, "one line\n" * 50, texts[3], texts[3], "".join(line() for _ in range(3000)), "a"]


def plain_likeness(a: str, b: str) -> float:
    parts = [Counter(re.findall(r"[^.!?\n]{1,400}[.!?\n]*|[.!?\n]+", text)) for text in (a, b)]
    every = (parts[0] | parts[1]).total()
    return (parts[0] & parts[1]).total() / every if every else 1.0


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_fingerprints_equal_plain_counts(spark, parts):
    texts = invented_texts()
    ids = [3 * i - 20 for i in range(len(texts))]
    rows = list(zip(ids, texts, ["clash"] * len(ids)))
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, borrowed string").repartition(4)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        found = {row.doc_id: row for row in ps.compare_with_edits(docs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(found) == ids
    texts = [text or "" for text in texts]
    prints = {}
    for i, text, following in zip(ids, texts, texts[1:] + texts[:1]):
        half, row = len(text) // 2, found[i]
        edited = text[: len(text) - half] + following[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.near_edited == pytest.approx(plain_likeness(text, edited))
        assert row.near_next == pytest.approx(plain_likeness(text, following))
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint
        assert (row.edited_fingerprint == row.fingerprint) == (plain_likeness(text, edited) == 1)


def test_rows_without_or_with_equal_ids(spark):
    rows = [(None, "c. d."), (5, "b."), (5, "a."), (5, "a."), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id is None, r.edited_sha256) for r in ps.compare_with_edits(docs).collect())
    order = ["a.", "a.", "b.", "", "c. d."]
    edited = [ps.half_replaced(text, following) for text, following in zip(order, order[1:] + order[:1])]
    assert found == sorted((i > 2, hashlib.sha256(text.encode()).hexdigest()) for i, text in enumerate(edited))
    assert ps.compare_with_edits(docs.limit(0)).count() == 0


def test_sketches_recover_differing_digests():
    old, new = ps.Paragraphs(["a. b. c.\nd"]), ps.Paragraphs(["a. x. c.\nd"])
    one = np.array([0])
    assert ps.differences(old.sketches(one, 6) - new.sketches(one, 6), 6).tolist() == [2]
    assert ps.differences(ps.Paragraphs(["".join(f"{i}." for i in range(500))]).sketches(one, 6), 6).tolist() == [-1]
