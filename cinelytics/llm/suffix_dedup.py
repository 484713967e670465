"""Removes strings of 50 bytes that an earlier document has too.

A sorted array of all suffixes shows repeated strings as neighbours, but only a small part
of a corpus repeats, and the rest need not be sorted:

1. Each window of 50 bytes is filed under the smallest hash among its 16-byte strings. Equal
   windows have equal keys, and neighbouring windows mostly share one. Keys that occur in one
   document only are dropped with their windows. A key with much text, as at the edge of a
   widely shared passage, is replaced by a hash of each whole window.
2. The text around the windows of other keys goes to a bucket by key, once for each group of
   documents. There, its suffixes are ordered by a difference cover, neighbours with equal
   prefixes are compared, and each window learns the smallest document that has it.
3. The answers return to the documents, one bit for each window.

Documents travel as slices, a few megabytes in one row, in a table bucketed by slice, so
answers join them without moving the text again. What tasks exchange are packed arrays.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.encoding import text_batches
from cinelytics.llm.suffix_order import equal_prefixes
from cinelytics.session import fresh_path
from cinelytics.sources.stages import hadoop_path, written_once

LENGTH = 50
GRAM = 16

#: Bytes of text in a slice, unless one document has more, and of the corpus for each bucket.
SLICE_BYTES = 2_000_000
BUCKET_BYTES = 6_000_000

#: Windows whose keys are computed at a time, few enough for a core's own cache.
WINDOWS_AT_ONCE = 1 << 15

#: Bytes of text whose suffixes are sorted together. A key with more of them is split by window.
SORTED_AT_ONCE = 1 << 18

#: Stands for a missing doc_id, which comes after all others.
NAMELESS = np.iinfo(np.int64).max


def mix(x: np.ndarray) -> np.ndarray:
    """Hashes numbers in place."""
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    return x


BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64))


def window_keys(text: np.ndarray) -> np.ndarray:
    """The key of the window at each position, for one window at least."""
    gram = BYTE_HASHES[text]
    for step in (1, 2, 4, 8):
        gram = mix(gram[:-step] * np.uint64(0xFF51AFD7ED558CCD) + gram[step:])
    span, width = 1, LENGTH - GRAM + 1
    while 2 * span <= width:
        gram, span = np.minimum(gram[:-span], gram[span:]), 2 * span
    return mix(np.minimum(gram[: len(gram) - (width - span)], gram[width - span :]))


def whole_window_keys(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of all bytes of the windows at ``starts``."""
    padded = np.zeros((len(starts), -(-LENGTH // 8) * 8), np.uint8)
    if len(starts):
        padded[:, :LENGTH] = np.lib.stride_tricks.sliding_window_view(text, LENGTH)[starts]
    key = np.zeros(len(starts), np.uint64)
    for word in padded.view("<u8").T:
        key = mix(key * np.uint64(0xFF51AFD7ED558CCD) + word + np.uint64(1))
    return mix(key)


class Slice:
    """Documents of one row: bytes, ends and ids; and the runs of windows that share a key."""

    def __init__(self, text: bytes, ends: bytes, ids: bytes):
        self.raw, self.text = text, np.frombuffer(text, np.uint8)
        self.ends, self.ids = np.frombuffer(ends, np.int64), np.frombuffer(ids, np.int64)
        keys, starts, counts = [], [], []
        inside = np.zeros(max(len(self.text) - LENGTH + 1, 0) + 1, np.int8)
        begins = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)
        long = self.ends - begins >= LENGTH
        first, last = begins[long], self.ends[long] - LENGTH
        for a in range(0, len(inside) - 1, WINDOWS_AT_ONCE):
            b = min(a + WINDOWS_AT_ONCE, len(inside) - 1)
            key = window_keys(self.text[a : b + LENGTH - 1])
            edge = np.zeros(b - a + 1, np.int64)
            here = (last >= a) & (first < b)
            np.add.at(edge, np.maximum(first[here], a) - a, 1)
            np.add.at(edge, np.minimum(last[here] + 1, b) - a, -1)
            valid = np.cumsum(edge[:-1]) > 0
            new = np.ones(b - a, bool)
            new[1:] = key[1:] != key[:-1]
            new[(first[here & (first >= a)] - a)] = True
            new[1:] |= valid[1:] != valid[:-1]
            at = np.flatnonzero(new)
            size = np.diff(np.append(at, b - a))
            good = valid[at]
            keys.append(key[at[good]])
            starts.append(at[good] + a)
            counts.append(size[good])
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        self.keys, self.starts, self.counts = join(keys, np.uint64), join(starts, np.int64), join(counts, np.int64)
        self.docs = self.ids[np.searchsorted(self.ends, self.starts, side="right")]

    def distinct_keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct keys, whether two documents here have them, their bytes of text, and each run's number among them."""
        order = np.argsort(self.keys, kind="stable")
        key, doc = self.keys[order], self.docs[order]
        first = np.ones(len(key), bool)
        first[1:] = key[1:] != key[:-1]
        at = np.flatnonzero(first)
        if not len(at):
            return key, np.zeros(0, bool), np.zeros(0, np.int64), order
        number = np.empty(len(key), np.int64)
        number[order] = np.cumsum(first) - 1
        return key[at], np.minimum.reduceat(doc, at) < np.maximum.reduceat(doc, at), np.add.reduceat(self.counts[order] + LENGTH - 1, at), number

    def regions(self, shared: np.ndarray, large: np.ndarray, number: np.ndarray):
        """Texts around runs whose key is ``shared``, as a dict from (key, text) to [smallest doc, windows, place] in key order.

        Runs of ``large`` keys are cut into single windows with keys of their own. Also
        returns the start, windows, document and place in the dict of every run.
        """
        runs = np.flatnonzero(shared[number]) if len(number) else number
        cut = large[number[runs]] if len(number) else np.zeros(0, bool)
        times = np.where(cut, self.counts[runs], 1)
        runs, cut = np.repeat(runs, times), np.repeat(cut, times)
        starts = self.starts[runs] + np.arange(len(runs)) - np.repeat(np.cumsum(times) - times, times)
        keys, counts = self.keys[runs], np.where(cut, 1, self.counts[runs])
        keys[cut] = whole_window_keys(self.text, starts[cut])
        order = np.argsort(keys, kind="stable")
        starts, counts, docs = starts[order], counts[order], self.docs[runs][order]
        found: dict[tuple[int, bytes], list[int]] = {}
        places = np.empty(len(order), np.int64)
        for i, (key, start, count, doc) in enumerate(zip(keys[order].tolist(), starts.tolist(), counts.tolist(), docs.tolist())):
            known = found.setdefault((key, self.raw[start : start + count + LENGTH - 1]), [doc, count, len(found)])
            if doc < known[0]:
                known[0] = doc
            places[i] = known[2]
        return found, starts, counts, docs, places


def bucket_bounds(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that sorted keys fall into, and where each begins (with the end)."""
    own = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    used, first = np.unique(own, return_index=True)
    return used, np.append(first, len(own))


def batch_of(schema: list[tuple[str, pa.DataType]], rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.record_batch([pa.array(c, kind) for c, (_, kind) in zip(columns, schema)], names=[name for name, _ in schema])


SENT_KEYS = [("bucket", pa.int32()), ("slice", pa.int64()), ("keys", pa.binary()), ("here", pa.binary()), ("sizes", pa.binary())]
SENT_TEXT = [("bucket", pa.int32()), ("slice", pa.int64()), ("keys", pa.binary()), ("text", pa.binary()), ("windows", pa.binary()), ("docs", pa.binary())]
ANSWER = [("slice", pa.int64()), ("bucket", pa.int32()), ("bits", pa.binary())]


def shared_keys(table: pa.Table) -> pa.Table:
    """For the keys that slices sent to a bucket, whether two documents have them and whether their text is too much to sort at once."""
    sent = [np.frombuffer(x, np.uint64) for x in table.column("keys").to_pylist()]
    here = np.concatenate([np.frombuffer(x, bool) for x in table.column("here").to_pylist()])
    sizes = np.concatenate([np.frombuffer(x, np.int64) for x in table.column("sizes").to_pylist()])
    number, counts = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)[1:]
    shared, total = counts > 1, np.zeros(len(counts), np.int64)
    shared[number[here]] = True
    np.add.at(total, number, sizes)
    bits, ends = np.stack([shared, total > SORTED_AT_ONCE], 1)[number], np.cumsum([len(x) for x in sent])
    answers = [np.packbits(part).tobytes() for part in np.split(bits, ends[:-1])]
    return pa.Table.from_batches([batch_of(ANSWER, list(zip(table.column("slice").to_pylist(), table.column("bucket").to_pylist(), answers)))])


def by_key(key: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> list[np.ndarray]:
    """``chosen`` texts in parts of about SORTED_AT_ONCE bytes, with all texts of a key in one part."""
    if not len(chosen):
        return []
    chosen = chosen[np.argsort(key[chosen], kind="stable")]
    first_of_key = np.searchsorted(key[chosen], key[chosen])
    part = (np.cumsum(sizes[chosen] + LENGTH - 1) // SORTED_AT_ONCE)[first_of_key]
    return np.split(chosen, np.flatnonzero(np.diff(part)) + 1)


def earlier_windows(table: pa.Table) -> pa.Table:
    """For each window that slices sent to a bucket, whether a smaller document has it.

    Where all texts of a key are equal, so are their windows, and nothing needs sorting.
    """
    number: dict[bytes, int] = {}
    which, counts, docs, ends = [], [], [], []
    keys = np.concatenate([np.frombuffer(x, np.uint64) for x in table.column("keys").to_pylist()])
    for text, windows, own in zip(*(table.column(c).to_pylist() for c in ("text", "windows", "docs"))):
        windows = np.frombuffer(windows, np.int64)
        stops = np.cumsum(windows + LENGTH - 1).tolist()
        which += [number.setdefault(text[a:b], len(number)) for a, b in zip([0, *stops], stops)]
        counts.append(windows)
        docs.append(np.frombuffer(own, np.int64))
        ends.append(int(windows.sum()))
    which, counts, docs = np.array(which), np.concatenate(counts), np.concatenate(docs)
    sizes = np.fromiter(map(len, number), np.int64, len(number)) - LENGTH + 1
    first = np.cumsum(sizes) - sizes
    least = np.full(len(number), NAMELESS)
    np.minimum.at(least, which, docs)
    smallest = np.repeat(least, sizes)
    key = np.empty(len(number), np.uint64)
    key[which] = keys
    texts_of_key = np.unique(key, return_inverse=True, return_counts=True)
    several = texts_of_key[2][texts_of_key[1]] > 1
    texts = list(number)
    for part in by_key(key, sizes, np.flatnonzero(several)):
        own = sizes[part]
        within = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
        text = np.frombuffer(b"".join([texts[i] for i in part]), np.uint8)
        group = equal_prefixes(text, np.arange(own.sum()) + np.repeat(np.arange(len(own)) * (LENGTH - 1), own), LENGTH)
        least_of_group = np.full(group.max() + 1, NAMELESS)
        np.minimum.at(least_of_group, group, np.repeat(least[part], own))
        smallest[np.repeat(first[part], own) + within] = least_of_group[group]
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    bits = smallest[np.repeat(first[which], counts) + within] < np.repeat(docs, counts)
    answers = [np.packbits(part).tobytes() for part in np.split(bits, np.cumsum(ends)[:-1])]
    return pa.Table.from_batches([batch_of(ANSWER, list(zip(table.column("slice").to_pylist(), table.column("bucket").to_pylist(), answers)))])


def unpacked(answers: list[dict] | None, sizes: dict[int, int]) -> np.ndarray:
    """The bits of all buckets, in their order."""
    own = {a["bucket"]: a["bits"] for a in answers or []}
    parts = [np.unpackbits(np.frombuffer(own[b], np.uint8), count=size) for b, size in sorted(sizes.items())]
    return np.concatenate(parts).astype(bool) if parts else np.zeros(0, bool)


def region_sizes(found: dict, buckets: int) -> tuple[dict[int, int], list[tuple[int, int, int]]]:
    """Windows in each bucket, and (bucket, first region, end) for regions in key order."""
    used, bounds = bucket_bounds(np.array([key for key, _ in found], np.uint64), buckets)
    windows = np.concatenate([[0], np.cumsum([count for _, count, _ in found.values()])]).astype(np.int64)
    cuts = list(zip(used.tolist(), bounds[:-1].tolist(), bounds[1:].tolist()))
    return {b: int(windows[z] - windows[a]) for b, a, z in cuts}, cuts


def _slices(docs: DataFrame) -> DataFrame:
    """Rows of packed documents: text, ends and ids, and all other columns as Arrow data."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part, texts in text_batches(batch, "text", SLICE_BYTES):
                raw = [t.encode() for t in texts]
                rest = part.drop_columns(["text"])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rest.schema) as out:
                    out.write_batch(rest)
                ids = np.asarray(part.column("doc_id").cast(pa.int64()).fill_null(NAMELESS))
                row = (number, b"".join(raw), np.cumsum([len(r) for r in raw], dtype=np.int64).tobytes(), ids.tobytes(), sink.getvalue().to_pybytes())
                yield batch_of([("slice", pa.int64()), ("text", pa.binary()), ("ends", pa.binary()), ("ids", pa.binary()), ("rest", pa.binary())], [row])
                number += 1

    return docs.mapInArrow(pack, "slice long, text binary, ends binary, ids binary, rest binary")


#: What a report says of each document.
FIGURES = (("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()))


def _without_repeats(docs: DataFrame, report: bool) -> DataFrame:
    spark = docs.sparkSession
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" if report else docs.schema
    table = f"text_slices_{uuid.uuid4().hex}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = fresh_path(spark, "text_slices")
    _slices(docs).write.bucketBy(parts, "slice").option("path", folder).option("compression", "zstd").saveAsTable(table)
    slices = spark.table(table)
    buckets = 1 + (slices.agg(F.sum(F.length("text"))).first()[0] or 0) // BUCKET_BYTES

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Slice]]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                yield row, Slice(row["text"], row["ends"], row["ids"])

    def send_keys(batches):
        for row, own in opened(batches):
            keys, here, sizes, _ = own.distinct_keys()
            used, bounds = bucket_bounds(keys, buckets)
            yield batch_of(SENT_KEYS, [(b, row["slice"], keys[i:j].tobytes(), here[i:j].tobytes(), sizes[i:j].tobytes()) for b, i, j in zip(used.tolist(), bounds, bounds[1:])])

    def shared_regions(row: dict, own: Slice):
        keys, _, _, number = own.distinct_keys()
        used, bounds = bucket_bounds(keys, buckets)
        shared, large = unpacked(row["shared"], dict(zip(used.tolist(), (2 * np.diff(bounds)).tolist()))).reshape(-1, 2).T
        return own.regions(shared, large, number)

    def send_text(batches):
        for row, own in opened(batches):
            found = shared_regions(row, own)[0]
            texts, keys = [text for _, text in found], np.array([key for key, _ in found], np.uint64)
            docs_windows = np.array(list(found.values()), np.int64).reshape(-1, 3)
            yield batch_of(
                SENT_TEXT,
                [(b, row["slice"], keys[i:j].tobytes(), b"".join(texts[i:j]), docs_windows[i:j, 1].tobytes(), docs_windows[i:j, 0].tobytes()) for b, i, j in region_sizes(found, buckets)[1]],
            )

    def finish(batches):
        for row, own in opened(batches):
            found, starts, counts, docs, places = shared_regions(row, own)
            bits = unpacked(row["earlier"], region_sizes(found, buckets)[0])
            least, windows, _ = np.array(list(found.values()), np.int64).reshape(-1, 3).T
            offset = np.cumsum(windows) - windows
            copy = docs > least[places]
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            gone = np.repeat(copy, counts) | bits[np.repeat(offset[places], counts) + within]
            begin = (np.repeat(starts, counts) + within)[gone]
            depth = np.zeros(len(own.text) + 1, np.int32)
            depth[begin] += 1
            depth[begin + LENGTH] -= 1
            removed = np.cumsum(depth[:-1]) > 0
            rest = pa.ipc.open_stream(row["rest"]).read_all().combine_chunks().to_batches()[0]
            parts = [(own.text[a:b], removed[a:b]) for a, b in zip([0, *own.ends.tolist()], own.ends.tolist())]
            if report:
                figures = [figures_of(text, cut) for text, cut in parts]
                yield pa.record_batch([rest.column("doc_id").cast(pa.int64()), *(pa.array(c, kind) for (_, kind), c in zip(FIGURES, zip(*figures)))], names=["doc_id", *(name for name, _ in FIGURES)])
            else:
                texts = pa.array([whole_characters(text, cut) for text, cut in parts], pa.string())
                yield pa.record_batch([texts if name == "text" else rest.column(name) for name in schema.names], names=schema.names)

    def answered(answers: DataFrame, name: str) -> DataFrame:
        return written_once(answers.groupBy("slice").agg(F.collect_list(F.struct("bucket", "bits")).alias(name)), "text_slices_answers")

    answer = "slice long, bucket int, bits binary"
    keys = slices.select("slice", "text", "ends", "ids").mapInArrow(send_keys, "bucket int, slice long, keys binary, here binary, sizes binary")
    shared = answered(keys.groupBy("bucket").applyInArrow(shared_keys, answer), "shared")
    texts = slices.select("slice", "text", "ends", "ids").join(shared, "slice", "left").mapInArrow(send_text, "bucket int, slice long, keys binary, text binary, windows binary, docs binary")
    earlier = answered(texts.groupBy("bucket").applyInArrow(earlier_windows, answer), "earlier")
    result = written_once(slices.join(shared, "slice", "left").join(earlier, "slice", "left").mapInArrow(finish, schema), "without_repeats")
    spark.sql(f"DROP TABLE {table}")
    # The table's files stay when it is dropped, as they lie in a folder of their own.
    fs, path = hadoop_path(spark, folder)
    fs.delete(path, True)
    return result


def whole_characters(text: np.ndarray, cut: np.ndarray) -> str:
    """What remains of a UTF-8 text once characters with a removed byte are removed whole."""
    if not cut.any():
        return text.tobytes().decode()
    character = np.cumsum((text & 0xC0) != 0x80) - 1
    broken = np.zeros(character[-1] + 1, bool)
    broken[character[cut]] = True
    return text[~broken[character]].tobytes().decode()


def figures_of(text: np.ndarray, cut: np.ndarray) -> tuple[int, int, int, str]:
    runs = np.count_nonzero(cut[1:] & ~cut[:-1]) + np.count_nonzero(cut[:1])
    return len(text), int(np.count_nonzero(cut)), int(runs), hashlib.sha256(text[~cut].tobytes()).hexdigest()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the bytes covered by 50-byte strings that also start in a smaller document.

    All columns stay as they are but ``text``, which is what remains without the characters
    of which a byte was removed. Strings are judged on the input and never reach from one
    document into the next. A null text becomes an empty one. Rows without doc_id come
    after all others; rows that share one, or have none, remove nothing from each other.
    """
    return _without_repeats(docs, report=False)


def passage_report(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (removed runs) and kept_sha256 (of the remaining bytes) for each document."""
    return _without_repeats(docs.select("doc_id", "text"), report=True)
