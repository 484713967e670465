"""Quality rules on repetition: how much of a text lies in n-grams and lines that recur.

Words become numbers, n-grams rolling hashes of them, and a sort finds hashes that
occur twice in one document. Every word inside such an n-gram counts as covered.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.encoding import slices, text_batches

#: Words of the windows whose repeats the base rule limits.
BASE_WINDOW = 8

#: A text is dropped when n-grams of so many words that recur hold over this share of its characters.
NGRAM_SHARES = {5: 0.5, 10: 0.3, 20: 0.25}

#: ... or when repeats of earlier lines hold over this share of its characters.
LINE_SHARE = 0.3

SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def covered(ids: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """Whether each word lies in an n-gram that occurs at least twice in its document."""
    windows = len(ids) - n + 1
    if windows < 2:
        return np.zeros(len(ids), bool)
    factor, rolled = np.uint64(0x5851F42D4C957F2D), np.zeros(windows, np.uint64)
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    for i in range(n):
        rolled = rolled * factor + mixed[i : i + windows]
    rolled = (rolled ^ doc[:windows].astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9) + doc[:windows].astype(np.uint64)
    inside = np.flatnonzero(doc[:windows] == doc[n - 1 :])
    order = inside[np.argsort(rolled[inside])]
    equal = (rolled[order[1:]] == rolled[order[:-1]]) & (doc[order[1:]] == doc[order[:-1]])
    repeated = np.concatenate([order[1:][equal], order[:-1][equal]])
    starts = np.zeros(len(ids) + 1, np.int64)
    starts[np.unique(repeated)] = 1
    open_windows = np.cumsum(starts[:-1])
    open_windows[n:] -= open_windows[:-n].copy()
    return open_windows > 0


def repetition_counts(texts: list[str]) -> dict[str, np.ndarray]:
    """Counts and shares for each text."""
    words = [text.encode().split() for text in texts]
    flat = list(chain.from_iterable(words))
    number = dict(zip(flat, range(len(flat))))
    ids = np.fromiter(map(number.__getitem__, flat), np.int64, len(flat))
    n_words = np.array([len(w) for w in words], np.int64)
    doc = np.repeat(np.arange(len(texts)), n_words)
    raw = np.frombuffer(b"".join(flat), np.uint8)
    ends = np.cumsum(np.fromiter(map(len, flat), np.int64, len(flat)))
    before = lambda flags: np.concatenate([[0], np.cumsum(flags)])
    chars = np.diff(before((raw & 0xC0) != 0x80)[np.concatenate([[0], ends])])
    symbols = np.diff(before(np.isin(raw, np.frombuffer(SYMBOLS, np.uint8)))[np.concatenate([[0], ends])])
    total = lambda values: np.bincount(doc, values, len(texts)).astype(np.int64)
    lines = [[line for line in text.split("\n") if line.strip(" \t\r\v\f")] for text in texts]
    out = {
        "n_words": n_words,
        "word_chars": total(chars),
        "n_symbols": total(symbols),
        "n_dup_lines": np.array([len(own) - len(set(own)) for own in lines], np.int64),
        "n_repeat_words": total(covered(ids, doc, BASE_WINDOW)),
    }
    share = lambda part, whole: part / np.maximum(whole, 1)
    out |= {f"share_{n}": share(total(covered(ids, doc, n) * chars), out["word_chars"]) for n in NGRAM_SHARES}
    sizes = np.array([[sum(map(len, own)), sum(map(len, set(own)))] for own in lines]).reshape(-1, 2)
    return out | {"share_lines": share(sizes[:, 0] - sizes[:, 1], sizes[:, 0])}


def repetition_rules(docs: DataFrame) -> DataFrame:
    """Counts, shares, base_failed and kept for each document of ``docs`` (doc_id, text).

    A null or empty text has no words and fails the base rule. Repeated rows each have a
    result row; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_batches(batch, "text"):
                found = [repetition_counts(group) for group in slices(texts)]
                columns = {name: np.concatenate([x[name] for x in found]) for name in found[0]}
                n_words, repeats = columns["n_words"], columns["n_repeat_words"]
                failed = (n_words < 20) | (100 * repeats > 30 * n_words)
                kept = ~failed & (columns["share_lines"] <= LINE_SHARE)
                for n, most in NGRAM_SHARES.items():
                    kept &= columns[f"share_{n}"] <= most
                columns = {name: pa.array(values) for name, values in columns.items()}
                columns = {"doc_id": part.column("doc_id"), **columns, "base_failed": pa.array(failed), "kept": pa.array(kept)}
                yield pa.record_batch(list(columns.values()), names=list(columns))

    shares = [f"share_{n} double" for n in NGRAM_SHARES] + ["share_lines double"]
    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), *shares, "base_failed boolean", "kept boolean"])
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)
    return counted.select("doc_id", *COUNTS, "base_failed", "kept", *(s.split()[0] for s in shares))
