"""The source audit against plain counting, on texts made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cinelytics.llm import source_divergence as sd


def plain_audit(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((a or "", b or "", c or "") for a, b, c in rows):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang, source].update(words)
        docs[lang].update(set(words))
    result = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        own = {source: c for (l, source), c in counts.items() if l == lang}

        def shares(count: Counter) -> dict:
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        apart = lambda p, q: (p - q) ** 2 // q
        every, whole = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for source, p in every.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), other.encode()) for other, q in every.items() if other != source]
            terms = [(-apart(p[t], whole[t]), t.encode()) for t in kept if own[source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return result


@pytest.mark.parametrize("block", [40, 500_000])
def test_audit_equals_plain_counts(spark, monkeypatch, block):
    monkeypatch.setattr(sd, "BLOCK_POSTINGS", block)
    pick = random.Random(4)
    words = ["Mill", "mill", "É", "é", "ß", "日本", "a1b", "x-y", "river's", " q", *(f"{a}{b}" for a in "abcdefgh" for b in "xyzuvw")]
    text = lambda n: " ".join(pick.choice(words[: pick.randint(5, len(words))]) for _ in range(n))
    rows = [(text(pick.randint(0, 40)), pick.choice(["en", "de", None]), pick.choice(["web", "web", "web", "news", "é", "", None])) for _ in range(150)]
    rows += [(None, "en", "blank"), ("", "fr", "a"), ("once only", "fr", "b"), ("?!", "fr", None), ("lone", "it", "x"), (text(9000), "en", "long")]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, source string, term string, n int").repartition(5)
    found = [tuple(r) for r in sd.audit_sources(docs, top_terms=20).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_audit(rows, 3, 20)


def test_no_documents(spark):
    assert sd.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
