"""Fingerprints that tell which paragraphs differ between two texts.

A fingerprint is an invertible Bloom lookup sketch. Every paragraph has a 64-bit digest,
which is added to one cell in each of three rows of cells. A cell holds how many digests
it got, their sum and the sum of their check values. Subtracting the cells of another
text leaves only the digests that one of the two lacks. Cells with a single digest give
it away; taking it out of its other cells uncovers more, until nothing is left. If some
cells stay full, there were too many differences, and larger sketches are compared.

All sums are modulo 2^64. Repeats of a paragraph have digests of their own.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.encoding import text_batches

#: Rows of cells, and cells in each row of a fingerprint.
ROWS, CELLS = 3, 6

#: A comparison that fails is done again with so many times the cells.
GROWTH = 4

#: Paragraphs end at line breaks and sentence ends, since many texts are a single line; runs
#: without either are cut at this length.
LONGEST = 400

_PARAGRAPH = re.compile(r"[^.!?\n]{1,%d}[.!?\n]*|[.!?\n]+" % LONGEST)


def mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """Unsigned 64-bit hashes of unsigned 64-bit numbers."""
    x = values + np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class Paragraphs:
    """Paragraph digests of several texts: ``text`` is the number of the text that each digest belongs to."""

    def __init__(self, texts: list[str]):
        digest = xxhash.xxh3_64_intdigest
        found = [[digest(part) for part in _PARAGRAPH.findall(text)] for text in texts]
        self.sizes = np.array([len(own) for own in found], np.int64)
        text = np.repeat(np.arange(len(texts)), self.sizes)
        digests = np.fromiter((d for own in found for d in own), np.uint64, len(text))
        order = np.lexsort((digests, text))
        self.text, digests = text[order], digests[order]
        at = np.arange(len(text))
        new = np.r_[True, (digests[1:] != digests[:-1]) | (self.text[1:] != self.text[:-1])][: len(text)]
        repeat = at - np.maximum.accumulate(np.where(new, at, 0)) if len(text) else at
        self.digests = np.where(repeat > 0, mixed(digests + repeat.astype(np.uint64), 7), digests)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def sketches(self, texts: np.ndarray, cells: int) -> np.ndarray:
        """Sketches of the chosen texts, as numbers by (text, count / sum / check, cell)."""
        sizes = self.sizes[texts]
        row = np.repeat(np.arange(len(texts)), sizes)
        own = self.digests[np.arange(len(row)) + np.repeat(self.starts[texts] - np.cumsum(sizes) + sizes, sizes)]
        empty = np.zeros((len(texts), 3, ROWS * cells), np.uint64)
        change(empty, row, own, np.ones(len(own), np.uint64), cells)
        return empty


def change(sketch: np.ndarray, row: np.ndarray, digests: np.ndarray, times: np.ndarray, cells: int) -> None:
    """Add each digest so many ``times`` to the sketch of its row."""
    width = 3 * ROWS * cells
    flat, own = sketch.reshape(-1), row * width
    values = (times, times * digests, times * mixed(digests, 0))
    for place in places(digests, cells):
        for part, value in enumerate(values):
            np.add.at(flat, own + part * ROWS * cells + place, value)


def places(digests: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cell of each digest in each row of cells."""
    return [i * cells + (mixed(digests, 1 + i + cells) % np.uint64(cells)).astype(np.int64) for i in range(ROWS)]


def differences(sketch: np.ndarray, cells: int) -> np.ndarray:
    """How many digests each subtracted sketch holds; -1 where they can't all be taken out.

    ``sketch`` is used up.
    """
    found, minus = np.zeros(len(sketch), np.int64), np.uint64(0xFFFFFFFFFFFFFFFF)
    active = np.arange(len(sketch))
    while len(active):
        times, sums, checks = (sketch[active, part] for part in range(3))
        digests = times * sums
        single = ((times == 1) | (times == minus)) & (mixed(digests, 0) == times * checks)
        row, cell = np.nonzero(single)
        digests, times = digests[row, cell], times[row, cell]
        # A digest may be alone in several cells; it counts where its first such cell is.
        first = np.ones(len(row), bool)
        for place in places(digests, cells):
            first &= (place >= cell) | ~single[row, place]
        row, digests, times = active[row[first]], digests[first], times[first]
        change(sketch, row, digests, -times, cells)
        np.add.at(found, row, 1)
        active = np.unique(row)
        # False single cells could bring digests in for ever.
        active = active[found[active] <= 2 * ROWS * cells]
    return np.where(sketch.any(axis=(1, 2)), -1, found)


def likeness(a: Paragraphs, b: Paragraphs, pairs: tuple[np.ndarray, np.ndarray], small: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Shared paragraphs as a part of all paragraphs (1 for two texts without any), by pair.

    ``pairs`` are the numbers of the texts in ``a`` and in ``b``, and ``small`` their
    fingerprints, if known.
    """
    left, right = pairs
    differ, cells = np.full(len(left), -1, np.int64), CELLS
    while (open_pairs := np.flatnonzero(differ < 0)).size:
        if small is None:
            small = a.sketches(left[open_pairs], cells), b.sketches(right[open_pairs], cells)
        differ[open_pairs] = differences(small[0] - small[1], cells)
        small, cells = None, cells * GROWTH
    both = a.sizes[left] + b.sizes[right]
    return np.where(both > 0, (both - differ) / np.maximum(both + differ, 1), 1.0)


def printed(sketches: np.ndarray) -> list[str]:
    """Fingerprints as text: 16-bit counts, 64-bit sums and 32-bit checks of all cells, in base 64."""
    parts = [sketches[:, 0].astype("<u2"), sketches[:, 1].astype("<u8"), sketches[:, 2].astype("<u4")]
    return [base64.b64encode(b"".join(row)).decode() for row in zip(*([own.tobytes() for own in part] for part in parts))]


def half_replaced(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many first characters of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def with_successors(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``borrowed``, in partitions of consecutive doc_ids.

    Each partition also has, at its end and marked as borrowed, the row that comes after its
    last one; the last row of all is followed by the first. Rows without doc_id come last,
    rows with equal doc_id in the order of their texts. Texts are shuffled once.
    """
    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("place", F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    cuts = rows.select(F.col("place").cast("double").alias("at")).approxQuantile("at", [i / parts for i in range(1, parts)], 1 / (4 * parts)) if parts > 1 else []
    cuts = [-float("inf"), *sorted(set(cuts)), float("inf")]
    if len(cuts) > 2:
        bucket = Bucketizer(splits=cuts, inputCol="at", outputCol="part")
        rows = bucket.transform(rows.withColumn("at", F.col("place").cast("double"))).withColumn("part", F.col("part").cast("int")).drop("at")
    else:
        rows = rows.withColumn("part", F.lit(0))
    # One number for each partition.
    heads = sorted(tuple(r) for r in rows.groupBy("part").agg(F.min("place")).collect())
    before = {place: heads[i - 1][0] for i, (_, place) in enumerate(heads)}
    lenders = F.create_map(*(F.lit(x) for pair in before.items() for x in pair)) if before else F.create_map().cast("map<bigint,int>")
    own = F.struct(F.col("part").alias("part"), F.lit(False).alias("borrowed"))
    lent = F.struct(lenders[F.col("place")].alias("part"), F.lit(True).alias("borrowed"))
    spots = F.when(F.col("place").isin(list(before)), F.array(own, lent)).otherwise(F.array(own))
    rows = rows.select("doc_id", "text", "place", F.inline(spots))
    return rows.repartitionById(parts, F.col("part")).sortWithinPartitions("borrowed", "place", "text").select("doc_id", "text", "borrowed")


RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (doc_id, text), and see how it likes an edited text and the next one.

    The edited text has its last half replaced by the beginning of the next document in
    doc_id order. ``near_edited`` and ``near_next`` are the shared part of all paragraphs, from
    0 to 1. A null text counts as empty; two texts without paragraphs are alike. Every row has
    a result row, repeated ones too, and other columns are ignored.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, ended = [], [], False
        for batch in batches:
            for part, own in text_batches(batch, "text"):
                if ended:
                    continue
                lent = np.flatnonzero(np.asarray(part.column("borrowed")))
                ended = len(lent) > 0
                stop = int(lent[0]) + 1 if ended else len(own)
                ids += part.column("doc_id").to_pylist()[:stop]
                texts += own[:stop]
                if len(texts) > 1:
                    yield compared(ids[:-1], texts)
                    ids, texts = ids[-1:], texts[-1:]

    return with_successors(docs).mapInArrow(compare, RESULT)


def compared(ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
    """Result rows of consecutive texts; the last text only serves the one before it."""
    edited = [half_replaced(text, following) for text, following in zip(texts, texts[1:])]
    whole, changed, every = Paragraphs(texts), Paragraphs(edited), np.arange(len(texts))
    own, other = whole.sketches(every, CELLS), changed.sketches(every[:-1], CELLS)
    near_edited = likeness(whole, changed, (every[:-1], every[:-1]), (own[:-1], other))
    near_next = likeness(whole, whole, (every[:-1], every[1:]), (own[:-1], own[1:]))
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in edited]
    columns = [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()), digests, printed(own[:-1]), printed(other), near_edited, near_next]
    return pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
