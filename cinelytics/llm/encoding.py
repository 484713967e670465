"""Tokenising whole documents word by word, with every distinct word encoded once.

Byte-level BPE vocabularies first cut a text into short pieces by a pattern and
merge bytes only inside a piece. A single space between two visible characters
always starts a new piece, so a text may be cut there, its words encoded on
their own, and the ids joined. Words repeat, so most are found in a cache. A word
enters it when it is seen again, since about half of all distinct words never are.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Characters of distinct words that a worker keeps encoded; beyond it the cache starts anew.
CACHE_CHARS = 10_000_000

#: Places of a table that marks the words seen so far by their hashes.
SEEN_PLACES = 1 << 22

#: Characters of text that are cut into words at a time.
SLICE_CHARS = 1_000_000

#: Distinct words that go to the tokenizer in one string, which costs less than a call for each.
JOINED_WORDS = 12

_RUN = re.compile(r"\s\s")
_CUT = re.compile(r"(?<=\S)(?= \S)")

#: Words that may be joined by line breaks: no line break inside, visible characters at both ends.
JOINABLE = re.compile(r" ?\S(?:[^\n]*\S)?")


def slices(texts: list[str], limit: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Consecutive texts in groups of about ``limit`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group


def text_batches(batch: pa.RecordBatch, column: str, limit: int = 4 * SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Parts of an Arrow batch with their texts (null: empty), each part of bounded size."""
    sizes = np.asarray(batch.column(column).cast(pa.large_string()).value_lengths().fill_null(0)) if hasattr(pa.Array, "value_lengths") else None
    if sizes is None:
        import pyarrow.compute as pc

        sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0))
    start, ends = 0, np.cumsum(sizes, dtype=np.int64)
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        part = batch.slice(start, stop - start)
        yield part, [t or "" for t in part.column(column).to_pylist()]
        start = stop


class WordEncoder:
    """Ids of whole texts as little-endian unsigned 32-bit bytes.

    ``encode_words`` encodes a list of strings, each on its own.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]]):
        self.encode_words = encode_words
        self.known: dict[str, bytes] = {}
        self.chars = 0
        self.seen = np.zeros(SEEN_PLACES, bool)

    @staticmethod
    def _words(text: str) -> list[str]:
        """The words of a text; all but the first stand for a space and the word,
        or, where they begin with a line break, for themselves."""
        if _RUN.search(text):
            first, *rest = _CUT.split(text)
            return [first, *(word[1:] for word in rest)]
        return text.replace("\n", " \n").split(" ")

    def _keep_repeated(self, words: list[str], ids: dict[str, bytes]) -> None:
        places = np.fromiter(map(hash, words), np.int64, len(words)) % SEEN_PLACES
        repeated = [words[i] for i in np.flatnonzero(self.seen[places]).tolist()]
        self.seen[places] = True
        self.known.update((word, ids[word]) for word in repeated)
        self.chars += sum(map(len, repeated))

    def encode(self, texts: list[str]) -> list[bytes]:
        out = []
        for group in slices(texts):
            cut = [self._words(text) for text in group]
            if self.chars > CACHE_CHARS:
                self.known, self.chars = {}, 0
            new = list(set().union(*(words[1:] for words in cut)).difference(self.known))
            fresh = dict(zip(new, self.encode_words([w if w[:1] == "\n" else " " + w for w in new])))
            heads = self.encode_words([words[0] for words in cut])
            known = self.known.get
            out += [head + b"".join([known(word) or fresh[word] for word in words[1:]]) for head, words in zip(heads, cut)]
            self._keep_repeated(new, fresh)
        return out


_ENCODERS: dict[str, WordEncoder] = {}


def tokenizer_file(path: str | None = None) -> str:
    """The content of a tokenizer file; the default is the byte-level one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def library_encoder(content: str) -> WordEncoder:
    """An encoder by the tokenizers library, made once in each worker process.

    Names of special tokens inside a text are ordinary text.
    """
    if content not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(content)
        tokenizer.encode_special_tokens = True

        line_break = tokenizer.encode("\n", add_special_tokens=False).ids[0]

        def encode_words(words: list[str]) -> list[bytes]:
            # Short lists joined by line breaks. A line break is an id of its own where a visible character is
            # before it, and a visible one or a space and a visible one after it.
            plain = [word for word in words if JOINABLE.fullmatch(word)]
            groups = [plain[i : i + JOINED_WORDS] for i in range(0, len(plain), JOINED_WORDS)]
            done: dict[str, bytes] = {}
            for group, encoding in zip(groups, tokenizer.encode_batch_fast(["\n".join(g) for g in groups], add_special_tokens=False)):
                ids = np.array(encoding.ids, "<u4")
                ends = [*np.flatnonzero(ids == line_break).tolist(), len(ids)]
                if len(ends) != len(group):
                    continue
                raw, start = ids.tobytes(), 0
                for word, end in zip(group, ends):
                    done[word] = raw[4 * start : 4 * end]
                    start = end + 1
            rest = list({word for word in words if word not in done})
            done.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(rest, tokenizer.encode_batch_fast(rest, add_special_tokens=False)))
            return [done[word] for word in words]

        _ENCODERS[content] = WordEncoder(encode_words)
    return _ENCODERS[content]
