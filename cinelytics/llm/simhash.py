"""Near duplicates by SimHash, found through counts of set bits.

A fingerprint has 32 segments of two bits. The numbers of set bits in them are a point
with 32 coordinates, and the Manhattan distance of two points is never more than the
number of bits in which the fingerprints differ. Written in unary (0, 1 or 11), a point
is again 64 bits, and the Manhattan distance is the number of different bits.

If two points are at most five apart, one half of their coordinates is at most two
apart, so there is a grid cell within one step of both halves. Fingerprints meet in
such cells, where those close as points are compared in their bits. A group of near copies
would have a link for each of its pairs, so each cell gives only as many as connect it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.encoding import text_batches
from cinelytics.llm.graph import connected_components
from cinelytics.sources.stages import written_once

SEED = 42

#: Shingle hashes whose bits are counted at a time.
HASHES_AT_ONCE = 1 << 16

#: Furthest that the grid cells below find.
MOST_BITS = 5

LOW_BITS, HIGH_BITS = 0x5555555555555555, 0xAAAAAAAAAAAAAAAA - (1 << 64)


def fingerprint(text: str, words: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number; 0 without words."""
    own = text.encode().lower().split()
    if not own:
        return 0
    joined = b" ".join(own)
    ends = np.cumsum(np.fromiter(map(len, own), np.int64, len(own)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(own) - words + 1)
    starts, ends = starts[:count].tolist(), ends[min(words, len(own)) - 1 :].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, count, HASHES_AT_ONCE):
        part = [digest(joined[a:b], SEED) for a, b in zip(starts[i : i + HASHES_AT_ONCE], ends[i : i + HASHES_AT_ONCE])]
        ones += np.unpackbits(np.array(part, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int, number: str | None = None) -> DataFrame:
    """doc_id and fingerprint of each document, and its ``number`` if that column is given."""
    own = [number] if number else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_batches(batch, "text"):
                yield pa.record_batch([part.column("doc_id"), pa.array([fingerprint(t, words) for t in texts], pa.int64()), *map(part.column, own)], names=["doc_id", "fingerprint", *own])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *own).mapInArrow(run, ", ".join(f"{c} long" for c in ("doc_id", "fingerprint", *own)))


def unary_counts(bits: Column) -> Column:
    """The set bits of each two-bit segment, moved to its low end."""
    low = bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(LOW_BITS))
    high = bits.bitwiseAND(F.shiftleft(bits, 1)).bitwiseAND(F.lit(HIGH_BITS))
    return low.bitwiseOR(high)


def grid_cells(point: Column) -> Column:
    """Cells within one step of each half of a point, as (half, cell)."""

    def cells(half: int) -> Column:
        own = F.shiftrightunsigned(point, 32 * half).bitwiseAND(F.lit(0xFFFFFFFF))
        # A step is a valid one if no segment ends as "10", which is no unary number.
        valid = lambda cell: F.shiftrightunsigned(cell, 1).bitwiseAND(F.bitwise_not(cell)).bitwiseAND(F.lit(LOW_BITS)) == 0
        around = F.filter(F.transform(F.array(*(F.lit(1 << i).cast("long") for i in range(32))), own.bitwiseXOR), valid)
        return F.transform(F.concat(F.array(own), around), lambda cell: F.shiftleft(cell, 1).bitwiseOR(F.lit(half)))

    return F.concat(cells(0), cells(1))


def fingerprint_links(nodes: DataFrame, most_bits: int) -> DataFrame:
    """Pairs (a, b) of ids in ``nodes`` (id, fingerprint; distinct ones) that differ in at most ``most_bits`` bits."""
    if most_bits > MOST_BITS:
        raise ValueError(f"the grid finds links of at most {MOST_BITS} bits")
    cells = nodes.select(F.explode(grid_cells(unary_counts(F.col("fingerprint")))).alias("cell"), "id", "fingerprint")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, ids, prints in whole_cells(batches):
            yield pa.record_batch([pa.array(part) for part in spanning_links(cell, ids, prints, most_bits)], names=["a", "b"])

    # One order of all rows, so that lost tasks find the same links again.
    return cells.repartition("cell").sortWithinPartitions("cell", "fingerprint").mapInArrow(links, "a long, b long").distinct()


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Batches in order of their first column, cut so that no value of it is in two of them."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        rows = [np.asarray(column) for column in batch.columns]
        if not len(rows[0]):
            continue
        cut = int(np.searchsorted(rows[0], rows[0][-1]))
        if cut or (held and held[0][0][-1] != rows[0][-1]):
            held.append([column[:cut] for column in rows])
            yield tuple(map(np.concatenate, zip(*held)))
            held = []
        held.append([column[cut:] for column in rows])
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def spanning_links(cell: np.ndarray, ids: np.ndarray, prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ids that connect all fingerprints of a cell that links connect, without closing a ring.

    Rows are in order of ``cell``. In each round, all cells compare one fingerprint with those
    that aren't reached yet: a reached one, if there is any left, else the first.
    """
    prints = prints.view(np.uint64)
    points = set_counts(prints)
    reached, found = np.zeros(len(cell), bool), []
    while True:
        # Cells whose fingerprints are all reached are done.
        first = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]][: len(cell)])
        sizes = np.diff(np.r_[first, len(cell)])
        waiting = np.add.reduceat(~reached, first, dtype=np.int64) if len(first) else sizes
        stays = np.repeat((sizes > 1) & (waiting > 0), sizes)
        cell, ids, prints, points, reached = (part[stays] for part in (cell, ids, prints, points, reached))
        if not len(cell):
            return tuple(np.concatenate(side) if found else np.zeros(0, np.int64) for side in (zip(*found) if found else [(), ()]))
        order = np.lexsort((~reached, cell))
        cell, ids, prints, points, reached = (part[order] for part in (cell, ids, prints, points, reached))
        new = np.r_[True, cell[1:] != cell[:-1]]
        first = np.flatnonzero(new)
        pivot = np.repeat(first, np.diff(np.r_[first, len(cell)]))
        near = ~reached & ~new & (np.bitwise_count(points ^ points[pivot]) <= most_bits)
        near[near] = np.bitwise_count(prints[near] ^ prints[pivot[near]]) <= most_bits
        found.append((ids[pivot[near]], ids[near]))
        reached = (reached | near)[~new]
        cell, ids, prints, points = (part[~new] for part in (cell, ids, prints, points))


def set_counts(prints: np.ndarray) -> np.ndarray:
    """``unary_counts`` of an array."""
    one = np.uint64(1)
    return ((prints | (prints >> one)) & np.uint64(LOW_BITS)) | (prints & (prints << one) & np.uint64(HIGH_BITS + (1 << 64)))


def near_duplicates(docs: DataFrame, words: int = 4, most_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (hex) and component_id for each document of ``docs`` (doc_id, text).

    Texts link when their fingerprints differ in at most ``most_bits`` bits; component_id is
    the smallest doc_id that links reach. Null, empty and blank texts have fingerprint zero
    and link like any other. Rows without doc_id take the component of their fingerprint.
    Repeated rows each have a result row; other columns are ignored.
    """
    marked = written_once(fingerprints(docs, words), "simhash")
    nodes = written_once(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "simhash")
    components = connected_components(fingerprint_links(nodes.where("id is not null"), most_bits))
    named = nodes.join(components, nodes["id"] == components["node"], "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_copies(docs: DataFrame, number: str, words: int = 4, most_bits: int = 4) -> DataFrame:
    """The ``number`` of every row but one of each group that links form.

    ``number`` is a column of whole numbers that is unique in each row. The row with the
    smallest doc_id stays, then the one with the smallest number; rows without doc_id come
    last. Rows that share a doc_id link only by their fingerprints.
    """
    marked = written_once(fingerprints(docs, words, number), "simhash")
    best = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", number)
    nodes = written_once(marked.groupBy("fingerprint").agg(F.min(best).alias("best")), "simhash")
    components = connected_components(fingerprint_links(nodes.select(F.col("fingerprint").alias("id"), "fingerprint"), most_bits))
    grouped = written_once(nodes.join(components, nodes["fingerprint"] == components["node"], "left").select(F.coalesce("component", "fingerprint").alias("component"), "best"), "simhash")
    stays = grouped.groupBy("component").agg(F.min("best").alias("best")).select(F.col(f"best.{number}").alias(number))
    return marked.select(number).join(stays, number, "left_anti")
