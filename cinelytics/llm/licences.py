"""Licence notices in documents, found by the Dice coefficient over word bigrams.

Words are runs of letters and digits in lower case. Consecutive lines that hold bigrams
of a template are compared, as windows of whole lines, with the templates of a fitting
size: a coefficient of at least t needs sizes whose ratio is between t / (2 - t) and its
inverse, so all other templates are left out before any bigrams are counted.

A notice may also share its lines with other words. So windows of words that begin and
end with a bigram of a template are compared with it too, wherever lines break. They
count as no smaller than the template: without the words that follow, "CC BY-SA 3.0"
would pass for version 4.0.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.encoding import text_batches

#: Licence id, kind, and wordings under which it is granted.
TEMPLATES = (
    ("MIT", "permissive", "Released under the MIT License."),
    ("MIT", "permissive", "Licensed under the MIT License."),
    ("MIT", "permissive", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""),
    ("ISC", "permissive", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("Apache-2.0", "permissive", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "permissive", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("BSD-2-Clause", "permissive", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""),
    ("GPL-3.0", "copyleft", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "copyleft", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""),
    ("MPL-2.0", "copyleft", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("CC-BY-4.0", "attribution", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "attribution", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "copyleft", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "copyleft", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "noncommercial", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "noncommercial", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("all-rights-reserved", "reserved", "All rights reserved."),
)

_WORD = re.compile(r"[^\W_]+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


class LicenceScanner:
    """Finds the wordings of ``templates`` with a coefficient of at least ``least``."""

    def __init__(self, templates=TEMPLATES, least: float = 0.8):
        self.least = least
        self.templates = [(name, kind, Counter(zip(w, w[1:]))) for name, kind, text in templates if len(w := words_of(text)) > 1]
        self.known = set().union(*(bigrams for *_, bigrams in self.templates))
        self.first = {a for a, _ in self.known}
        self.owners = {pair: [i for i, (*_, bigrams) in enumerate(self.templates) if pair in bigrams] for pair in self.known}
        self.ratio = least / (2 - least)
        self.largest = max(bigrams.total() for *_, bigrams in self.templates) / self.ratio

    def likeness(self, template: int, shared: int, size: int) -> tuple[float, str, str]:
        """(coefficient, licence, kind) for so many shared bigrams in a window of ``size``; 0 where sizes don't fit."""
        name, kind, bigrams = self.templates[template]
        fits = self.ratio * size <= bigrams.total() <= size / self.ratio
        return (2 * shared / (size + bigrams.total()) if fits else 0.0, name, kind)

    def blocks(self, lines: list[list[str]]) -> Iterator[list[tuple[int, list[str]]]]:
        """Runs of consecutive lines, numbered, that each hold a known bigram; blank lines may lie between."""
        block: list[tuple[int, list[str]]] = []
        for number, words in enumerate(lines):
            if not words:
                continue
            if not self.first.isdisjoint(words) and not self.known.isdisjoint(zip(words, words[1:])):
                block.append((number, words))
            elif block:
                yield block
                block = []
        if block:
            yield block

    def line_windows(self, lines: list[list[str]], begins: list[int]) -> Iterator[tuple[float, int, int, str, str]]:
        """(coefficient, first word, end, licence, kind) of whole lines that fit a template."""
        for block in self.blocks(lines):
            for i in range(len(block)):
                size, last, seen, shared = -1, [], Counter(), Counter()
                for number, words in map(block.__getitem__, range(i, len(block))):
                    size += len(words)
                    if size > self.largest:
                        break
                    joined = last + words
                    for pair in zip(joined, joined[1:]):
                        seen[pair] += 1
                        shared.update(t for t in self.owners.get(pair, ()) if seen[pair] <= self.templates[t][2][pair])
                    last = words[-1:]
                    score, name, kind = max((self.likeness(t, n, size) for t, n in shared.items()), default=(0.0, "", ""))
                    if score >= self.least:
                        yield score, begins[block[i][0]], begins[number + 1], name, kind

    def word_windows(self, words: list[str]) -> Iterator[tuple[float, int, int, str, str]]:
        """The same for windows of words that begin and end with a bigram of the template."""
        pairs, hits = list(zip(words, words[1:])), defaultdict(list)
        for at, pair in enumerate(pairs):
            for template in self.owners.get(pair, ()):
                hits[template].append(at)
        for template, places in hits.items():
            name, kind, bigrams = self.templates[template]
            size = bigrams.total()
            needed = max(1, int(self.least * size))
            for i, (first, last) in enumerate(zip(places, places[needed - 1 :])):
                if last - first >= size / self.ratio:
                    continue
                left, shared = dict(bigrams), 0
                for at in map(places.__getitem__, range(i, len(places))):
                    if at - first >= size / self.ratio:
                        break
                    if left[pairs[at]]:
                        left[pairs[at]] -= 1
                        shared += 1
                        score = 2 * shared / (size + max(size, at - first + 1))
                        if score >= self.least:
                            yield score, first, at + 2, name, kind

    def scan(self, text: str) -> list[tuple[str, str, float, int, int]]:
        """(licence, kind, coefficient, first line, last line) of notices that share no word; the best, then the longest, is chosen first."""
        lines = [words_of(line) for line in text.split("\n")]
        begins = [0, *accumulate(map(len, lines))]
        found = [*self.line_windows(lines, begins), *self.word_windows([word for words in lines for word in words])]
        taken: set[int] = set()
        out = []
        for score, first, end, name, kind in sorted(found, key=lambda f: (-f[0], f[1] - f[2], *f[1:])):
            if taken.isdisjoint(range(first, end)):
                taken.update(range(first, end))
                out.append((first, (name, kind, score, bisect_right(begins, first) - 1, bisect_right(begins, end - 1) - 1)))
        return [notice for _, notice in sorted(out)]


def licence_notices(docs: DataFrame, templates=TEMPLATES, least: float = 0.8) -> DataFrame:
    """One row for each notice in ``docs`` (doc_id, text): doc_id, licence, kind, dice, first_line, last_line.

    Lines count from 0. Null and empty texts have no notices; repeated rows each have
    theirs; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner(templates, least)
        for batch in batches:
            for part, texts in text_batches(batch, "text"):
                rows = [(doc, *notice) for doc, text in zip(part.column("doc_id").to_pylist(), texts) for notice in scanner.scan(text)]
                columns = list(zip(*rows)) or [()] * 6
                kinds = [pa.int64(), pa.string(), pa.string(), pa.float64(), pa.int32(), pa.int32()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "licence", "kind", "dice", "first_line", "last_line"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, licence string, kind string, dice double, first_line int, last_line int")
