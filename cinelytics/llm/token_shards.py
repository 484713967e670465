"""Binary token files with constant-time access by document key.

A folder holds shard files and ``manifest`` (a Parquet table with a row for each
shard). Shards follow the order of document keys. A shard file is

* a JSON header line that lists the arrays below by name, type and length;
* ``keys`` and ``named``: the key of each document, and 0 where it has none;
* ``ends``: the position after each document's last id;
* ``bits``, ``levels``, ``ranks``: a minimal perfect hash over the distinct keys;
* ``prints`` and ``firsts``: at each hash value, a fingerprint of the key and the
  number of the first document with it;
* ``ids``: the raw ids of all documents, 16 bits each where the vocabulary allows.

The hash has levels of bits. A key sits at the first level where no other key that is
left shares its bit, and its hash value is the number of set bits before its own.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.llm.encoding import library_encoder, text_batches, tokenizer_file
from cinelytics.session import fresh_path

#: Ids after which a task closes a shard and begins the next.
SHARD_IDS = 16_000_000

MANIFEST = "shard string, task int, number int, documents long, tokens long"


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hashes of 64-bit keys."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def build_hash(keys: np.ndarray) -> dict[str, np.ndarray]:
    """Levels of a minimal perfect hash over distinct keys."""
    levels, bits = [], []
    while len(keys):
        width = 2 * len(keys) + 1
        at = (mixed(keys, len(levels)) % np.uint64(width)).astype(np.int64)
        alone = np.bincount(at, minlength=width) == 1
        bits.append(alone)
        levels.append(width)
        keys = keys[~alone[at]]
    flat = np.concatenate(bits) if bits else np.zeros(0, bool)
    return {"bits": flat.astype(np.uint8), "levels": np.array(levels, np.int64), "ranks": np.cumsum(flat, dtype=np.int64) - flat}


def hash_values(index: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The hash value of each key; -1 where no level holds it."""
    value, left, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, width in enumerate(index["levels"].tolist()):
        at = base + (mixed(keys[left], level) % np.uint64(width)).astype(np.int64)
        here = index["bits"][at] > 0
        value[left[here]] = index["ranks"][at[here]]
        left, base = left[~here], base + width
    return value


def pack_shard(keys: np.ndarray, named: np.ndarray, ids: list[np.ndarray], width: str) -> bytes:
    """The content of a shard file for documents in key order."""
    distinct, first = np.unique(keys[named], return_index=True)
    index = build_hash(distinct)
    value = hash_values(index, distinct)
    prints, firsts = np.zeros(len(distinct), np.uint32), np.zeros(len(distinct), np.int64)
    prints[value] = mixed(distinct, -1) >> np.uint64(32)
    firsts[value] = np.flatnonzero(named)[first]
    arrays = {"keys": keys, "named": named.astype(np.uint8), "ends": np.cumsum([len(x) for x in ids], dtype=np.int64)}
    arrays |= index | {"prints": prints, "firsts": firsts, "ids": np.concatenate(ids).astype(width)}
    header = json.dumps([[name, a.dtype.str, len(a)] for name, a in arrays.items()])
    return header.encode() + b"\n" + b"".join(a.tobytes() for a in arrays.values())


class Shard:
    """A shard file in memory, with access to a document's ids by its key."""

    def __init__(self, content: bytes):
        start = content.index(b"\n") + 1
        self.arrays = {}
        for name, kind, length in json.loads(content[:start]):
            self.arrays[name] = np.frombuffer(content, kind, length, start)
            start += self.arrays[name].nbytes

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of the first document of each key; -1 for keys that aren't here."""
        value = hash_values(self.arrays, keys)
        if not len(self.arrays["prints"]):
            return value
        right = (value >= 0) & (self.arrays["prints"][value] == (mixed(keys, -1) >> np.uint64(32)).astype(np.uint32))
        return np.where(right, self.arrays["firsts"][value], -1)

    def span(self, document: int) -> tuple[int, int]:
        return int(self.arrays["ends"][document - 1]) if document else 0, int(self.arrays["ends"][document])

    def ids(self, document: int) -> np.ndarray:
        start, end = self.span(document)
        return self.arrays["ids"][start:end]


def write_token_shards(docs: DataFrame, folder: str, end_id: int = 2, tokenizer: str | None = None, shard_ids: int = SHARD_IDS) -> None:
    """Tokenise ``docs`` (doc_id, text) into shard files under ``folder``.

    Null texts count as empty; each document ends with ``end_id``. Documents are in
    ascending doc_id order, those without one first. A task that runs twice writes files
    of new names, and only those of the finished attempt are in the manifest.
    """
    content = tokenizer_file(tokenizer)
    width = "<u2" if max(end_id, *json.loads(content)["model"]["vocab"].values()) < 1 << 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, end = library_encoder(content), np.array([end_id], "<u4").tobytes()
        files, root = FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (FileSystem.from_uri("file://" + folder))
        files.create_dir(root, recursive=True)
        task, number = TaskContext.get().partitionId(), 0
        keys, named, ids, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.tokens"
            with files.open_output_stream(f"{root}/{name}") as out:
                out.write(pack_shard(np.concatenate(keys), np.concatenate(named), ids, width))
            return pa.RecordBatch.from_pylist(
                [{"shard": name, "task": task, "number": number, "documents": len(ids), "tokens": held}],
                pa.schema([("shard", pa.string()), ("task", pa.int32()), ("number", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64())]),
            )

        for batch in batches:
            for part, texts in text_batches(batch, "text"):
                column = part.column("doc_id")
                keys.append(np.asarray(column.fill_null(0)))
                named.append(np.asarray(column.is_valid()))
                ids += [np.frombuffer(raw + end, "<u4").astype(width) for raw in encoder.encode(texts)]
                held += sum(map(len, ids[-len(texts) :]))
                if held >= shard_ids:
                    yield close()
                    number += 1
                    keys, named, ids, held = [], [], [], 0
        if ids:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


def read_token_shards(spark, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in the shard files under ``folder``.

    Each document's ids are found through its key; documents without a key, by position.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    earlier = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.select("shard", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (FileSystem.from_uri("file://" + folder))
        for batch in batches:
            for name, before in zip(*(batch.column(c).to_pylist() for c in ("shard", "before"))):
                with files.open_input_stream(f"{root}/{name}") as source:
                    shard = Shard(source.read())
                keys, named = shard.arrays["keys"], shard.arrays["named"] > 0
                number = np.arange(len(keys))
                run = np.maximum.accumulate(np.where(np.r_[True, (keys[1:] != keys[:-1]) | (named[1:] != named[:-1])], number, 0))
                at = np.where(named, shard.find(keys) + number - run, number)
                spans = [shard.span(i) for i in at.tolist()]
                yield pa.record_batch(
                    [
                        pa.array(keys, pa.int64(), mask=~named),
                        pa.array([before + start for start, _ in spans], pa.int64()),
                        pa.array([end - start for start, end in spans], pa.int64()),
                        pa.array([zlib.crc32(shard.ids(i).astype("<u4").tobytes()) for i in at.tolist()], pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    # A fixed number of partitions, since a manifest is small but the files it names are not.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return shards.repartition(tasks, "shard").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_contents(docs: DataFrame, end_id: int = 2, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` to token files in a fresh shared folder and list what they hold."""
    folder = fresh_path(docs.sparkSession, "token_shards")
    write_token_shards(docs, folder, end_id, tokenizer)
    return read_token_shards(docs.sparkSession, folder)
