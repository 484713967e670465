"""Compressing vectors to a few bytes: each part of a vector becomes the number of a codebook entry.

Codebooks are learnt by k-means in whole numbers. The first round compares every part with
every entry. After that, a part keeps a short list of its closest other entries, each with a
lower bound of its distance, and one outer bound for all entries that aren't listed. When the
entries move, bounds shrink by as much. A part stays where it is if its own distance, computed
anew, is below all bounds. Else the entries whose bounds are too low are compared in whole
numbers, and only if the outer bound is too low are all entries. Lists get shorter where
their ends aren't needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.sources.stages import written_once

#: Vectors that are compared with the codebooks at a time.
COMPARED = 4096

#: Share of the codebook that is listed at first, and at least.
LISTED, LEAST_LISTED = 8, 16

#: Components are whole numbers below this, so that squared distances fit 64 bits.
LIMIT = 1 << 28

#: A bound must exceed a distance by so much of it to count, which covers rounding.
MARGIN = 1e-6

STATE = "vec_id long, label int, whole binary, code binary, near binary, low binary, sums array<long>"


def usable(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows of ``vectors`` whose embedding has a finite number in each place and the usual length."""
    small = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < LIMIT // scale, F.lit(False)))
    rows = vectors.where(F.col("embedding").isNotNull() & small)
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual["n"] if usual else 0))


def squared(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of every row of ``x`` from every entry, exact."""
    kind = np.float64 if max(np.abs(x).max(initial=0), np.abs(entries).max(initial=0)) ** 2 * 4 * x.shape[1] < 1 << 53 else np.int64
    x, entries = x.astype(kind), entries.astype(kind)
    return (x * x).sum(1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(1)


def below(distance: np.ndarray) -> np.ndarray:
    """Distances as 16-bit floats that are never larger."""
    short = np.minimum(distance, 65504).astype(np.float16)
    return np.where(short > distance, np.nextafter(short, np.float16(0)), short)


def listed(distance: np.ndarray, code: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` closest entries but ``code``, and their distances, followed by the next distance."""
    distance = np.sqrt(distance.astype(np.float64))
    distance[np.arange(len(code)), code] = np.inf
    near = np.argsort(distance, axis=1)[:, : count + 1]
    return near[:, :count], np.take_along_axis(distance, near, 1)


def settle(x: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, near: np.ndarray, low: np.ndarray) -> int:
    """Assign parts ``x`` to moved ``entries``. ``code``, ``near`` and ``low`` are brought up to date.

    Returns how many listed entries had to be looked at for some part.
    """
    own = np.sqrt(((x - entries[code]) ** 2).sum(1).astype(np.float64)) * (1 + MARGIN)
    low[:, :-1] -= moved[near]
    low[:, -1] -= moved.max()
    np.maximum(low, 0, out=low)
    # The bound for an entry and all after it, so these are in order.
    ordered = np.minimum.accumulate(low[:, ::-1], axis=1)[:, ::-1]
    depth = (ordered <= own[:, None]).sum(1)
    count = near.shape[1]
    some = np.flatnonzero((depth > 0) & (depth <= count))
    if len(some):
        asked = np.concatenate([code[some, None], near[some]], 1)
        distance = ((x[some, None] - entries[asked]) ** 2).sum(2)
        order = np.lexsort((asked, distance), axis=1)
        asked, distance = np.take_along_axis(asked, order, 1), np.take_along_axis(distance, order, 1)
        code[some], near[some], low[some, :count] = asked[:, 0], asked[:, 1:], np.sqrt(distance[:, 1:])
    every = np.flatnonzero(depth > count)
    if len(every):
        distance = squared(x[every], entries)
        code[every] = distance.argmin(1)
        near[every], low[every] = listed(distance, code[every], count)
    return int(depth[some].max(initial=0)) if not len(every) else count


def assign(batches: Iterator[pa.RecordBatch], books: np.ndarray, moved: np.ndarray | None, scale: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``STATE`` with codes for ``books``; the last row has sums and counts of all entries' parts.

    ``moved`` is how far entries moved since the state that is read; without it, vectors are read.
    """
    parts, size, width = books.shape
    sums, counts = np.zeros((parts * size, width), np.int64), np.zeros(parts * size, np.int64)

    def state(rows: pa.RecordBatch, whole: np.ndarray, code: np.ndarray, near: np.ndarray, low: np.ndarray) -> pa.RecordBatch:
        at = (code + np.arange(parts) * size).ravel()
        np.add.at(sums, at, whole.reshape(-1, width))
        np.add.at(counts, at, 1)
        short = np.int16 if np.abs(whole).max(initial=0) < 1 << 15 else np.int32
        packed = [whole.astype(short), code.astype(np.uint8), near.astype(np.uint8), below(low)]
        return pa.record_batch([rows.column("vec_id"), rows.column("label"), *(pa.array([own.tobytes() for own in values], pa.binary()) for values in packed), pa.nulls(len(rows), pa.list_(pa.int64()))], names=names)

    names = ["vec_id", "label", "whole", "code", "near", "low", "sums"]
    for batch in batches:
        for start in range(0, batch.num_rows, COMPARED):
            rows = batch.slice(start, COMPARED)
            if moved is None:
                whole = whole_numbers(rows.column("embedding"), parts, width, scale)
                count = min(max(1, size // LISTED), size - 1)
                code, near, low = np.zeros((len(whole), parts), np.int64), np.zeros((len(whole), parts, count), np.int64), np.zeros((len(whole), parts, count + 1))
                for part, entries in enumerate(books):
                    distance = squared(whole[:, part], entries)
                    code[:, part] = distance.argmin(1)
                    near[:, part], found = listed(distance, code[:, part], count)
                    low[:, part, : found.shape[1]] = np.where(np.isinf(found), 65504, found)
                yield state(rows, whole, code, near, low)
                continue
            # Lists that were written together have one length, but rows come mixed.
            lengths = np.array([len(own) for own in rows.column("near").to_pylist()])
            kinds = np.array([len(own) for own in rows.column("whole").to_pylist()])
            for length, kind in np.unique(np.stack([lengths, kinds], 1), axis=0):
                own = rows.filter(pa.array((lengths == length) & (kinds == kind)))
                unpack = lambda name, form, *shape: np.frombuffer(b"".join(own.column(name).to_pylist()), form).reshape(len(own), parts, *shape)
                whole = unpack("whole", np.int16 if kind == 2 * parts * width else np.int32, width).astype(np.int64)
                code, near = unpack("code", np.uint8).astype(np.int64), unpack("near", np.uint8, -1 if length else 0).astype(np.int64)
                low = unpack("low", np.float16, near.shape[2] + 1).astype(np.float64)
                deepest = 0
                for part, entries in enumerate(books):
                    given = [np.ascontiguousarray(values[:, part]) for values in (code, near, low)]
                    deepest = max(deepest, settle(whole[:, part], entries, moved[part], *given))
                    code[:, part], near[:, part], low[:, part] = given
                count = min(near.shape[2], max(deepest, size // LEAST_LISTED))
                low = np.concatenate([low[:, :, :count], low[:, :, count:].min(2, keepdims=True)], 2)
                yield state(own, whole, code, near[:, :, :count], low)
    yield pa.record_batch([*(pa.nulls(1, kind) for kind in (pa.int64(), pa.int32(), *[pa.binary()] * 4)), pa.array([[*sums.ravel().tolist(), *counts.tolist()]], pa.list_(pa.int64()))], names=names)


def whole_numbers(column: pa.Array, parts: int, width: int, scale: int) -> np.ndarray:
    return np.floor(np.asarray(column.flatten(), np.float64) * scale).astype(np.int64).reshape(-1, parts, width)


def learn_codes(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (vec_id, embedding, label), and the codebooks by part, entry and component.

    The codes are a table of vec_id, label, code (a byte for each part) and error (squared
    distance from the entries, in units of ``1 / scale``). Components are rounded down to such
    units. Codebooks begin with the vectors of the smallest vec_ids and are moved to the
    rounded means of their parts ``rounds`` times; ties go to the lower entry.

    Left out are vectors that are null, contain a null or no finite number, have another
    length than most, or components too large for 64-bit arithmetic (about a million). With
    fewer vectors than ``entries``, all of them begin the codebooks. Other columns are ignored.
    Equal vec_ids are rows like any other.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part, so codebooks have 1 to 256 entries")
    spark = vectors.sparkSession
    rows = usable(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("int").alias("label")), scale)
    first = [r["embedding"] for r in rows.orderBy(F.asc_nulls_last("vec_id"), "embedding").select("embedding").limit(entries).collect()]
    if not first:
        return spark.createDataFrame([], "vec_id long, label int, code binary, error long"), np.zeros((parts, 0, 0), np.int64)
    width, uneven = divmod(len(first[0]), parts)
    if uneven or not width:
        raise ValueError(f"vectors of {len(first[0])} components can't be cut into {parts} equal parts")
    books = np.floor(np.array(first) * scale).astype(np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    state, moved = rows, None
    for _ in range(rounds):
        state = written_once(state.mapInArrow(lambda batches, books=books, moved=moved: assign(batches, books, moved, scale), STATE), "vector_codes")
        # One sum for each component of each entry.
        totals = state.where("sums is not null").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("n")).orderBy("pos").collect()
        totals = np.array([row["n"] for row in totals], np.int64)
        sums, counts = totals[: books.size].reshape(books.shape), totals[books.size :].reshape(*books.shape[:2], 1)
        means = np.where(counts > 0, sums // np.maximum(counts, 1), books)
        moved, books = np.sqrt(((means - books) ** 2).sum(2).astype(np.float64)) * (1 + MARGIN), means
        state = state.where("sums is null")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in assign(batches, books, moved, scale):
            batch = batch.filter(pa.array(np.asarray(batch.column("sums").is_null())))
            if len(batch):
                code = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts)
                raw = b"".join(batch.column("whole").to_pylist())
                whole = np.frombuffer(raw, np.int16 if len(raw) == 2 * code.size * width else np.int32).reshape(-1, parts, width)
                error = ((whole - books[np.arange(parts), code]) ** 2).sum((1, 2))
                yield pa.record_batch([batch.column("vec_id"), batch.column("label"), batch.column("code"), pa.array(error)], names=["vec_id", "label", "code", "error"])

    return written_once(state.mapInArrow(finish, "vec_id long, label int, code binary, error long"), "vector_codes"), books
