"""Vector codes against plain k-means in whole numbers, on vectors made up here."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from cinelytics.llm import jobs, vector_codes


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int):
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)]
    books = [[cut(v)[p] for _, v in kept[:entries]] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for step in range(rounds + 1):
        codes = {i: [min((apart(x, e), n) for n, e in enumerate(books[p])) for p, x in enumerate(cut(v))] for i, v in kept}
        for p in range(parts if step < rounds else 0):
            for n in range(len(books[p])):
                own = [cut(v)[p] for i, v in kept if codes[i][p][1] == n]
                if own:
                    books[p][n] = tuple(sum(x) // len(own) for x in zip(*own))
    return codes, books


def made_up(seed: int, count: int, width: int, size: float = 1.0) -> list[tuple]:
    pick = random.Random(seed)
    centres = [[pick.gauss(0, 0.2) for _ in range(width)] for _ in range(9)]
    rows = [(i, [size * (x + pick.gauss(0, 0.05)) for x in pick.choice(centres)], pick.choice([1, 2, None])) for i in range(count)]
    return rows + [(-5, None, 1), (-4, [None] + [0.1] * (width - 1), 1), (-3, [math.nan] * width, 1), (-2, [math.inf] * width, 2), (count, [0.0] * width, 3), (count + 1, [0.0] * width, 3)]


@pytest.mark.parametrize("count,parts,entries,rounds,size", [(700, 4, 32, 4, 1), (300, 16, 64, 2, 1), (20, 4, 64, 2, 1), (90, 4, 20, 3, 30_000), (40, 4, 1, 2, 1)])
def test_codes_equal_plain_k_means(spark, count, parts, entries, rounds, size):
    rows = made_up(count, count, 32, size)
    table = spark.createDataFrame([(*r, b"clash") for r in rows], "vec_id long, embedding array<double>, label int, code binary").repartition(3)
    found, books = vector_codes.learn_codes(table, parts, entries, rounds)
    codes, plain = plain_codes(rows, parts, entries, rounds)
    assert books.tolist() == [[list(e) for e in book] for book in plain]
    assert {r.vec_id: (list(r.code), r.error) for r in found.collect()} == {i: ([n for _, n in c], sum(d for d, _ in c)) for i, c in codes.items()}


def test_job_adds_up_labels(spark, tmp_path):
    rows = made_up(1, 200, 64)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    kept = [tuple(r) for r in spark.read.parquet(str(tmp_path / "embeddings.parquet")).select("vec_id", "embedding", "label").collect()]
    codes, books = plain_codes(kept, 16, 64, 2)
    labels = {i: label for i, _, label in rows}
    errors = {i: sum(d for d, _ in c) for i, c in codes.items()}
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    for row in jobs.compressed_vectors(spark, str(tmp_path)).collect():
        assert row.code == "".join(f"{n:02x}" for _, n in codes.pop(row.vec_id))
        assert row.label_error == sum(e for i, e in errors.items() if labels[i] == labels[row.vec_id])
        assert (row.error, row.codebooks_sha256) == (errors[row.vec_id], digest)
    assert not codes


def test_nothing_to_compress(spark):
    empty = spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int")
    assert vector_codes.learn_codes(empty)[0].count() == 0
