"""How the sources of a corpus differ from each other in their words.

Each source of a language has a share for every term of the language, smoothed so that
no share is zero. The divergence of two sources sums ``(p - q)^2 / q`` over all terms.

Most terms are missing from most sources, and missing terms all have the share of a zero
count. So the sum starts as if both sources lacked every term, is corrected for the terms
that one of them has, and again for those that both have. The last kind is found row by
row, as in Gustavson's product of sparse matrices: a source looks up each of its terms in
an index of who else has it, and adds to one running number for each other source. Terms
are dealt over blocks that are computed apart; no pair of postings is ever a row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.llm.encoding import text_batches
from cinelytics.llm.small_tables import attach
from cinelytics.sources.stages import written_once

#: Whole shares are numbers of this size.
WHOLE = 1_000_000_000

#: Distinct terms that a task counts before it passes them on.
COUNTED_TERMS = 300_000

#: Postings of a block of terms, and how many of them are compared at a time.
BLOCK_POSTINGS, COMPARED = 500_000, 1_000_000

#: Letters in lower case; every other ASCII character as a space. Other bytes belong to letters.
_LETTERS = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (texts with it), in part sums of each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (times, texts) in seen.items():
                if times:
                    own = [pa.array([value] * len(times), pa.string()) for value in (lang, source)]
                    terms = pa.array(list(times), pa.binary()).cast(pa.string())
                    yield pa.record_batch([*own, terms, pa.array(list(times.values()), pa.int64()), pa.array([texts[t] for t in times], pa.int64())], names=["lang", "source", "term", "n", "docs"])
            seen.clear()

        for batch in batches:
            for part, own in text_batches(batch, "text"):
                for lang, source, text in zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), own):
                    times, texts = seen.setdefault((lang, source), (Counter(), Counter()))
                    terms = text.encode().translate(_LETTERS).split(b" ")
                    times.update(terms)
                    texts.update(set(terms))
                    # Neighbouring separators leave empty strings.
                    times.pop(b"", None)
                if sum(len(times) for times, _ in seen.values()) > COUNTED_TERMS:
                    yield from counted()
        yield from counted()

    return docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def share(count: Column | str, total: str, terms: str) -> Column:
    """The smoothed share of a count, as a whole number from 1."""
    up = F.lit(WHOLE).cast("decimal(10,0)") * (F.col(count) + 1 if isinstance(count, str) else count + 1).cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", up, F.nullif(F.col(total) + F.col(terms), F.lit(0)).cast("decimal(20,0)"))


def apart(p, q):
    """``(p - q)^2 / q``, rounded down, of whole numbers."""
    return (p - q) * (p - q) // q


def block_divergences(postings: pa.Table, groups: pa.Table) -> pa.Table:
    """Divergence of every source from every other over one block of terms.

    ``postings`` has source, term and share; ``groups`` has each source once, with the share
    of a term that it lacks.
    """
    names = groups.column("source").combine_chunks()
    lacking, size = np.asarray(groups.column("absent").fill_null(1)), len(names)
    source = np.asarray(pc.index_in(postings.column("source"), names)).astype(np.int64)
    term = np.asarray(postings.column("term").combine_chunks().dictionary_encode().indices).astype(np.int64)
    order = np.argsort(term, kind="stable")
    # The index: postings by term, and where each term's begin.
    term, source, shares = term[order], source[order], np.asarray(postings.column("share"))[order]
    terms = int(term[-1]) + 1 if len(term) else 0
    starts = np.searchsorted(term, np.arange(terms + 1))
    # Equal shares of a source differ equally from a missing term, so they are counted.
    kinds, times = np.unique(np.stack([source, shares]), axis=1, return_counts=True)
    by_source = np.argsort(source, kind="stable")
    bounds = np.searchsorted(source[by_source], np.arange(size + 1))
    rows = []
    for own in range(size):
        zero = lacking[own]
        both_lack = apart(zero, lacking)
        total = terms * both_lack
        mine = kinds[0] == own
        for value, n in zip(kinds[1][mine], times[mine]):
            total += n * (apart(value, lacking) - both_lack)
        np.add.at(total, kinds[0], times * (apart(zero, kinds[1]) - both_lack[kinds[0]]))
        held = by_source[bounds[own] : bounds[own + 1]]
        step = max(1, COMPARED // max(size, 1))
        for i in range(0, len(held), step):
            at = held[i : i + step]
            first, many = starts[term[at]], starts[term[at] + 1] - starts[term[at]]
            others = np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)
            p, q, peer = np.repeat(shares[at], many), shares[others], source[others]
            np.add.at(total, peer, apart(p, q) - apart(p, lacking[peer]) - apart(zero, q) + both_lack[peer])
        rows.append(total)
    lang = groups.column("lang")[0]
    every = np.arange(size)
    return pa.table({
        "lang": pa.array([lang.as_py()] * (size * size), pa.string()),
        "source": names.take(pa.array(np.repeat(every, size))),
        "item": names.take(pa.array(np.tile(every, size))),
        "value": pa.array(np.concatenate(rows)),
    }).filter(pa.array(np.repeat(every, size) != np.tile(every, size)))


def audit_sources(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare each source of ``docs`` (text, lang, source) with the others of its language.

    Returns lang, source, part, item, value and rank. In part ``pair``, item is another source
    and value the divergence of ``source`` from it. In part ``term``, item is a term that
    ``source`` has more often than its language as a whole, and value what it adds to the
    divergence from the language; the first ``top_terms`` are listed. Terms are runs of letters,
    ASCII ones in lower case, that occur in at least ``least_docs`` texts of the language.

    Null texts, languages and sources count as empty strings. A source without terms has
    pairs too; in a language without terms all values are 0. Ties are in order of item. Every
    row counts, repeated ones too; other columns are ignored, and an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    of_term = Window.partitionBy("lang", "term")
    counts = term_counts(docs).repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = counts.withColumns({"lang_n": F.sum("n").over(of_term), "docs": F.sum("docs").over(of_term)})
    kept = written_once(counts.where(F.col("docs") >= least_docs).drop("docs"), "source_divergence")

    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    groups = written_once(groups.withColumn("absent", share(F.lit(0), "total", "terms")), "source_divergence")

    shares = attach(kept, groups, ["lang", "source"]).select("lang", "source", "term", share("n", "total", "terms").alias("share"), share("lang_n", "lang_total", "terms").alias("lang_share"))
    more = shares.where("share > lang_share")
    value = F.call_function("div", (F.col("share") - F.col("lang_share")) * (F.col("share") - F.col("lang_share")), F.col("lang_share"))
    term_rows = more.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value.alias("value"))

    blocks = -(-kept.count() // BLOCK_POSTINGS) or 1
    postings = shares.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"))
    sides = groups.select("lang", "source", "absent", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    pairs = postings.groupBy("lang", "block").cogroup(sides.groupBy("lang", "block")).applyInArrow(block_divergences, "lang string, source string, item string, value long")
    pair_rows = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(ranked)
    return pair_rows.withColumn("rank", rank).unionByName(term_rows.withColumn("rank", rank).where(F.col("rank") <= top_terms))
