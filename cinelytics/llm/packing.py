"""Packing documents into training sequences by patterns of lengths.

Documents are tokenised and cut into pieces no longer than a sequence. Only the
histogram of piece lengths, which has one number for each length, reaches the
driver. There, patterns of up to three lengths that fill a sequence exactly get
repeat counts by non-negative least squares against the histogram; rounded counts
are placed, and what is left over is packed by best fit. Each piece finds its place
from its rank among the pieces of its length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.llm.encoding import library_encoder, text_batches, tokenizer_file
from cinelytics.sources.stages import written_once

#: Rounds of the least-squares fit.
FIT_ROUNDS = 300

#: Shares of the fitted repeats that are tried. What isn't placed keeps short pieces for packing
#: the leftovers; the share that needs the fewest sequences is taken.
PLACED_SHARES = (0.9, 0.5, 0.2)

PIECES = "doc_id long, piece int, start long, length int, ids binary, task int, nth long"


def cut_pieces(docs: DataFrame, content: str, size: int, end_id: int) -> DataFrame:
    """Pieces of tokenised documents, numbered within task and length.

    A document longer than ``size`` is cut from its end, so only its first piece is shorter.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = library_encoder(content), np.array([end_id], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for part, texts in text_batches(batch, "text"):
                ids = [raw + end for raw in encoder.encode(texts)]
                sizes = np.array([len(raw) // 4 for raw in ids], np.int64)
                number = -(-sizes // size)
                row = np.repeat(np.arange(len(ids)), number)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
                stop = sizes[row] - (number[row] - 1 - piece) * size
                start = np.maximum(stop - size, 0)
                length = stop - start
                own = [ids[r][4 * a : 4 * b] for r, a, b in zip(row.tolist(), start.tolist(), stop.tolist())]
                order = np.argsort(length, kind="stable")
                run = length[order]
                nth = np.empty(len(row), np.int64)
                nth[order] = np.arange(len(row)) - np.searchsorted(run, run) + seen[run]
                seen += np.bincount(length, minlength=size + 1)
                columns = [part.column("doc_id").take(pa.array(row)), piece, start, length, own, np.full(len(row), task), nth]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64()]
                yield pa.record_batch([pa.array(c, k) if not isinstance(c, pa.Array) else c for c, k in zip(columns, kinds)], names=["doc_id", "piece", "start", "length", "ids", "task", "nth"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pieces, PIECES)


def exact_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """All triples a >= b >= c of the given lengths, or zero for none, that sum to ``size``."""
    usable = np.zeros(size + 1, bool)
    usable[lengths] = usable[0] = True
    found = []
    for a in lengths[lengths >= -(-size // 3)]:
        b = np.arange(-(-(size - a) // 2), min(a, size - a) + 1)
        c = size - a - b
        good = usable[b] & usable[c]
        found.append(np.stack([np.full(good.sum(), a), b[good], c[good]], 1))
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def fit_repeats(histogram: np.ndarray, patterns: np.ndarray, rounds: int = FIT_ROUNDS) -> np.ndarray:
    """Repeats of each pattern by non-negative least squares, with multiplicative updates."""
    size = len(histogram) - 1
    target = histogram.astype(float)
    target[0] = 0
    use = lambda x: np.bincount(patterns.ravel(), np.repeat(x, 3), size + 1) * (np.arange(size + 1) > 0)
    back = lambda y: y[patterns].sum(1)
    x = np.full(len(patterns), max(target.sum(), 1) / max(len(patterns), 1) / 3)
    wanted = back(target)
    for _ in range(rounds):
        x *= wanted / np.maximum(back(use(x)), 1e-12)
    return x


def whole_repeats(histogram: np.ndarray, patterns: np.ndarray, fitted: np.ndarray) -> np.ndarray:
    """Whole repeat counts that use no length more often than it occurs.

    Running sums are rounded, which keeps totals over neighbouring patterns; then what is
    overused is cut back.
    """
    repeats = np.diff(np.floor(np.concatenate([[0], np.cumsum(fitted)]) + 0.5)).astype(np.int64)
    left = histogram.astype(np.int64).copy()
    left[0] = np.iinfo(np.int64).max // 4
    for i in np.flatnonzero(repeats):
        lengths, times = np.unique(patterns[i], return_counts=True)
        repeats[i] = min(repeats[i], int((left[lengths] // times).min()))
        left[lengths] -= repeats[i] * times
    return repeats


def best_fit(histogram: np.ndarray, size: int) -> list[tuple[list[int], int]]:
    """Pack the counted lengths, longest first, each into the fullest sequence it fits.

    Sequences of equal content are handled together, so the work depends on the number
    of different lengths rather than on the number of pieces.
    """
    room: dict[int, list[tuple[list[int], int]]] = defaultdict(list)
    for length in np.flatnonzero(histogram)[::-1].tolist():
        left = int(histogram[length])
        for space in sorted(s for s in room if s >= length):
            while left and room[space]:
                lengths, times = room[space].pop()
                each = min(space // length, -(-left // times))
                filled = min(times, left // each)
                if times > filled:
                    room[space].append((lengths, times - filled))
                room[space - each * length].append((lengths + [length] * each, filled))
                left -= each * filled
            if not left:
                break
        if left:
            each = min(size // length, left)
            room[size - each * length].append(([length] * each, left // each))
            if left % each:
                room[size - left % each * length].append(([length] * (left % each), 1))
    return [group for groups in room.values() for group in groups]


def plan_places(histogram: np.ndarray, size: int) -> dict[int, np.ndarray]:
    """For each length, rows (pieces before, first sequence, offset): consecutive ranks get consecutive sequences."""
    patterns = exact_patterns(np.flatnonzero(histogram), size)
    fitted, plans = fit_repeats(histogram, patterns), []
    for share in PLACED_SHARES:
        repeats = whole_repeats(histogram, patterns, share * fitted)
        used = [([n for n in pattern if n], times) for pattern, times in zip(patterns[repeats > 0].tolist(), repeats[repeats > 0].tolist())]
        rest = histogram - np.bincount(patterns.ravel(), np.repeat(repeats, 3), size + 1).astype(np.int64)
        rest[0] = 0
        plans.append(used + best_fit(rest, size))
    plan = min(plans, key=lambda groups: sum(times for _, times in groups))
    places, before, sequence = defaultdict(list), defaultdict(int), 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            places[length].append((before[length], sequence, offset))
            before[length] += times
            offset += length
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def pack_documents(docs: DataFrame, size: int = 2048, end_id: int = 0, tokenizer: str | None = None) -> DataFrame:
    """One row for each piece: doc_id, piece, start, length, ids, sequence_id, offset.

    ``ids`` are the piece's token ids as little-endian unsigned 32-bit numbers. The pieces of
    a sequence, joined by offset, are its tokens; what remains up to ``size`` is padding.
    Each document is its token ids and ``end_id``; a null or empty text is only that id.
    Every row is packed, rows with equal or null doc_id too; other columns are ignored.
    """
    pieces = written_once(cut_pieces(docs, tokenizer_file(tokenizer), size, end_id), "packing/pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = written_once(counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "packing/counts")
    histogram = np.zeros(size + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    places = plan_places(histogram, size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (np.asarray(batch.column(c)) for c in ("length", "rank"))
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for value in np.unique(length):
                own, rows = length == value, places[int(value)]
                at = np.searchsorted(rows[:, 0], rank[own], side="right") - 1
                sequence[own] = rows[at, 1] + rank[own] - rows[at, 0]
                offset[own] = rows[at, 2]
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids")]
            yield pa.record_batch([*kept, pa.array(sequence), pa.array(offset)], names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    return (
        pieces.join(counts.select("length", "task", "before"), ["length", "task"])
        .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids", (F.col("before") + F.col("nth")).alias("rank"))
        .mapInArrow(place, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")
    )
