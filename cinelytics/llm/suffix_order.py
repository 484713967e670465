"""Suffixes in the order of their first bytes, by a difference cover.

Of every three positions two are sampled. The triples at sampled positions are sorted
and named by rank, and the text of names is ordered in the same way until names cover
the wanted length. The other suffixes are then merged in: each is a byte or two and a
sampled suffix, whose place is known.
"""

from __future__ import annotations

import numpy as np


def ranked(key: np.ndarray) -> np.ndarray:
    """Dense ranks of non-negative numbers."""
    places = max(len(key) - 1, 1).bit_length()
    if int(key.max(initial=0)).bit_length() + places <= 63:
        # Number and position in one integer: sorting values is far quicker than sorting positions.
        both = np.sort(key << places | np.arange(len(key)))
        order, ordered = both & ((1 << places) - 1), both >> places
    else:
        order = np.argsort(key)
        ordered = key[order]
    rank = np.empty(len(key), np.int64)
    rank[order] = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]]))
    return rank


def named(*parts: np.ndarray) -> np.ndarray:
    """Ranks of tuples, equal for equal tuples; ``parts`` are non-negative and most significant first."""
    key, places = parts[0].astype(np.int64), max(len(parts[0]) - 1, 1).bit_length()
    for part in parts[1:]:
        more = int(part.max(initial=0)).bit_length()
        if int(key.max(initial=0)).bit_length() + more + places > 63:
            key = ranked(key)
        key = key << more | part
    return ranked(key)


def smaller(values: np.ndarray, than: np.ndarray) -> np.ndarray:
    """How many of ``values`` are smaller than each of ``than``; both are small non-negative numbers."""
    most = max(values.max(initial=0), than.max(initial=0)) + 1
    return np.concatenate([[0], np.cumsum(np.bincount(values, minlength=most))])[than]


def suffix_ranks(text: np.ndarray, length: int) -> np.ndarray:
    """For each position, a rank that is smaller for a suffix whose first ``length`` symbols are smaller.

    Suffixes that share those symbols may have equal or different ranks, with none of
    another beginning between them. The end of the text is smaller than any symbol.
    """
    n = len(text)
    text = np.concatenate([text.astype(np.int64) + 1, np.zeros(4, np.int64)])
    zero, one, two = (np.arange(i, n, 3) for i in range(3))
    sampled = np.concatenate([one, two])
    if not len(sampled):
        return np.zeros(n, np.int64)
    names = named(text[sampled], text[sampled + 1], text[sampled + 2])
    if length > 3 and names.max() + 1 < len(names):
        # A smallest name parts the two sampled sequences, so that no suffix runs from one into the other.
        parted = suffix_ranks(np.insert(names + 1, len(one), 0), -(-length // 3))
        names = np.delete(parted, len(one))
    rank = np.zeros(n + 4, np.int64)
    rank[sampled] = names + 1
    out = np.zeros(n, np.int64)
    out[sampled] = smaller(names, names)
    # A suffix at a third position against those one after, then those two after.
    both = np.concatenate([zero, one])
    key = named(text[both], rank[both + 1])
    own, other = key[: len(zero)], key[len(zero) :]
    out[zero] = smaller(own, own) + smaller(other, own)
    out[one] += smaller(own, other)
    both = np.concatenate([zero, two])
    key = named(text[both], text[both + 1], rank[both + 2])
    own, other = key[: len(zero)], key[len(zero) :]
    out[zero] += smaller(other, own)
    out[two] += smaller(own, other)
    return out


def equal_prefixes(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Group numbers of ``starts``: equal where the next ``length`` bytes (eight at least) are equal."""
    order = np.argsort(suffix_ranks(text, length)[starts], kind="stable")
    at = starts[order]
    words = np.lib.stride_tricks.sliding_window_view(text, 8)
    fresh = np.zeros(len(at), bool)
    fresh[:1] = True
    for shift in [*range(0, length - 8, 8), length - 8]:
        word = np.ascontiguousarray(words[at + shift]).view(np.uint64).ravel()
        fresh[1:] |= word[1:] != word[:-1]
    group = np.empty(len(at), np.int64)
    group[order] = np.cumsum(fresh) - 1
    return group
