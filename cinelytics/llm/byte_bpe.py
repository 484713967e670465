"""Byte-level BPE in numpy: many words at a time, one merge a round in each.

Distinct words are sorted into buckets by length and laid out as a padded matrix of
token ids. In each round every row merges its leftmost pair of lowest rank; a row
without a pair that can merge is done. Pairs are looked up in a hash table.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.encoding import WordEncoder, text_batches

#: How texts are cut into words before bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Rank of a pair that can't merge.
NEVER = np.int32(2**31 - 1)

#: Longest word, in bytes, that is merged in a matrix; longer ones are merged one by one.
MATRIX_BYTES = 128

#: Ids in one matrix.
MATRIX_CELLS = 1 << 20


class ByteBpe:
    """Encodes and decodes with a table of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.words = dict(zip(ranks.values(), ranks))
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        left, right, merged = np.array(pairs or np.zeros((0, 3)), np.int64).T
        self.bits = max(4, int(4 * len(merged)).bit_length())
        self.keys, self.values = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, NEVER, np.int32)
        keys = left << 32 | right
        at, waiting = self._slot(keys), np.arange(len(keys))
        while len(waiting):
            free = self.keys[at[waiting]] == -1
            placed, first = np.unique(at[waiting[free]], return_index=True)
            chosen = waiting[free][first]
            self.keys[placed], self.values[placed] = keys[chosen], merged[chosen]
            waiting = np.setdiff1d(waiting, chosen, assume_unique=True)
            at[waiting] = (at[waiting] + 1) % len(self.keys)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges to, which is its rank; NEVER if it doesn't merge or has padding (-1)."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF
        shape, keys = keys.shape, keys.ravel()
        at = self._slot(keys)
        out, held = np.full(len(keys), NEVER, np.int32), self.keys[at]
        hit = held == keys
        out[hit] = self.values[at[hit]]
        left_over = np.flatnonzero(~hit & (held != -1) & (keys >= 0))
        while len(left_over):
            at[left_over] = (at[left_over] + 1) % len(self.keys)
            held = self.keys[at[left_over]]
            hit = held == keys[left_over]
            out[left_over[hit]] = self.values[at[left_over[hit]]]
            left_over = left_over[~hit & (held != -1)]
        return out.reshape(shape)

    def _merge_matrix(self, ids: np.ndarray) -> list[bytes]:
        """Ids of words laid out as rows padded with -1."""
        done: list[bytes] = [b""] * len(ids)
        rows, pairs = np.arange(len(ids)), self.merged(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = pairs.argmin(1) if pairs.shape[1] else np.zeros(len(rows), np.int64)
            best = pairs[np.arange(len(rows)), at] if pairs.shape[1] else np.full(len(rows), NEVER)
            over = best == NEVER
            if over.any():
                sizes = (ids[over] >= 0).sum(1)
                for row, own, size in zip(rows[over].tolist(), ids[over], sizes.tolist()):
                    done[row] = own[:size].astype("<u4").tobytes()
                rows, ids, pairs, at, best = rows[~over], ids[~over], pairs[~over], at[~over], best[~over]
                if not len(rows):
                    break
            every, columns = np.arange(len(rows)), np.arange(ids.shape[1] - 1)
            # Close the gap after the merged pair, and drop columns that are padding in every row.
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), 1)
            ids[every, at] = best
            at_end = (at == columns[-1]) if len(columns) else at < 0
            pad = np.full((len(rows), 1), -1, np.int32)
            ids = np.concatenate([ids, pad], 1)
            pairs = np.concatenate([np.take_along_axis(pairs, columns[:-1] + (columns[:-1] > at[:, None]), 1), np.full((len(rows), 1), NEVER)], 1)
            before = np.maximum(at - 1, 0)
            pairs[every, at] = self.merged(ids[every, at], ids[every, at + 1])
            pairs[every, before] = self.merged(ids[every, before], ids[every, before + 1])
            width = max(1, int((ids >= 0).any(0).sum()))
            ids, pairs = ids[:, :width], pairs[:, : width - 1]
        return done

    def _merge_long(self, word: bytes) -> bytes:
        """The same merges for one long word, with its pairs in a heap."""
        ids = self.single[np.frombuffer(word, np.uint8)].tolist()
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        rank = lambda i: self.ranks.get(self.words[ids[i]] + self.words[ids[after[i]]]) if after[i] >= 0 else None
        heap = [(r, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (r := rank(i)) is not None]
        heapq.heapify(heap)
        while heap:
            merged, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue
            ids[i], ids[j] = merged, None
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and (r := rank(k)) is not None:
                    heapq.heappush(heap, (r, k, ids[k], ids[after[k]]))
        return np.array([i for i in ids if i is not None], "<u4").tobytes()

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, a match of the split pattern, as little-endian 32-bit bytes."""
        raw = [word.encode() for word in words]
        out: list[bytes] = [b""] * len(raw)
        sizes = np.array([len(r) for r in raw], np.int64)
        for i in np.flatnonzero(sizes > MATRIX_BYTES):
            out[i] = self._merge_long(raw[i])
        order = np.argsort(sizes, kind="stable")
        order = order[(sizes[order] > 0) & (sizes[order] <= MATRIX_BYTES)]
        while len(order):
            width = min(MATRIX_BYTES, max(4, 1 << int(sizes[order[0]] - 1).bit_length()))
            bucket = order[: min(np.searchsorted(sizes[order], width, side="right"), MATRIX_CELLS // width)]
            order = order[len(bucket) :]
            text = np.frombuffer(b"".join(raw[i].ljust(width, b"\0") for i in bucket), np.uint8).reshape(-1, width)
            ids = np.where(np.arange(width) < sizes[bucket][:, None], self.single[text], np.int32(-1))
            for i, done in zip(bucket.tolist(), self._merge_matrix(ids)):
                out[i] = done
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.words.__getitem__, ids.tolist()))


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The rank table of a file with a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


_CODECS: dict[bytes, tuple[ByteBpe, WordEncoder]] = {}


def codec(content: bytes, split: str = SPLIT) -> tuple[ByteBpe, WordEncoder]:
    """A codec and its encoder of whole texts, made once in each worker process."""
    key = hashlib.md5(content + split.encode()).digest()
    if key not in _CODECS:
        bpe, pattern = ByteBpe(read_ranks(content)), regex.compile(split)

        def encode_strings(strings: list[str]) -> list[bytes]:
            cut = [pattern.findall(s) for s in strings]
            words = list(set().union(*cut))
            known = dict(zip(words, bpe.encode_words(words)))
            return [b"".join(map(known.__getitem__, c)) for c in cut]

        _CODECS[key] = bpe, WordEncoder(encode_strings)
    return _CODECS[key]


def encode_and_decode(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256 of every document of ``docs`` (doc_id, text).

    Ids hash as little-endian unsigned 32-bit integers. A null text counts as empty and
    has no tokens; repeated rows each have a result row; other columns are ignored.
    """
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        content = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, encoder = codec(content)
        for batch in batches:
            for part, texts in text_batches(batch, "text"):
                encoded = encoder.encode(texts)
                yield pa.record_batch(
                    [
                        part.column("doc_id"),
                        pa.array([len(raw) // 4 for raw in encoded], pa.int64()),
                        pa.array([hashlib.sha256(raw).hexdigest() for raw in encoded]),
                        pa.array([hashlib.sha256(bpe.decode(np.frombuffer(raw, "<u4"))).hexdigest() for raw in encoded]),
                    ],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def ranks_content(ranks_file: str | None) -> bytes:
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """(doc_id, ids) with the token ids of every document of ``docs`` (doc_id, text).

    A null or empty text has an empty list; repeated rows each have a result row; other columns are ignored.
    """
    content = ranks_content(ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, encoder = codec(content)
        for batch in batches:
            for part, texts in text_batches(batch, "text"):
                encoded = encoder.encode(texts)
                ends = np.cumsum([0, *(len(raw) // 4 for raw in encoded)], dtype=np.int32)
                ids = np.frombuffer(b"".join(encoded), "<i4")
                yield pa.record_batch([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """(doc_id, text) for every row of ``encoded`` (doc_id, ids).

    Null ids give an empty text. Ids that were cut inside a character give U+FFFD for its incomplete bytes.
    """
    content = ranks_content(ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, _ = codec(content)
        for batch in batches:
            texts = [bpe.decode(np.asarray(ids or [], np.int64)).decode("utf-8", "replace") for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(run, "doc_id long, text string")
