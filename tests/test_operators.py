"""Operators on small frames built in the test, including rows that are null, repeated or extreme."""

from __future__ import annotations

from cinelytics.operators import missing, outliers


def test_tiered_fill_flags_the_values_it_filled(spark):
    # Made-up values: "x" is 40% null (flag tier), "y" is 0% null, "z" is 20% null (group-median tier).
    rows = [(1, "a", None, 1.0, 1.0), (2, "a", None, 2.0, None), (3, "a", 3.0, 3.0, 3.0),
            (4, "b", 4.0, 4.0, 5.0), (5, "b", 5.0, 5.0, 7.0)]
    df = spark.createDataFrame(rows, "id int, g string, x double, y double, z double")
    out = {r["id"]: r for r in missing.tiered_fill(df, ["x", "y", "z"], "g").collect()}
    assert [out[i]["x"] for i in range(1, 6)] == [-1.0, -1.0, 3.0, 4.0, 5.0]
    assert [out[i]["x_missing"] for i in range(1, 6)] == [1, 1, 0, 0, 0]
    assert [out[i]["y_missing"] for i in range(1, 6)] == [0] * 5
    assert out[2]["z"] == 2.0 and out[2]["z_missing"] == 0


def test_outlier_flags_mark_the_extreme_row(spark):
    # Made-up values with one extreme row and one null.
    rows = [(i, float(v)) for i, v in enumerate([10, 11, 12, 13, 14, 1000])] + [(6, None)]
    df = spark.createDataFrame(rows, "id int, v double")
    out = {r["id"]: r for r in outliers.flags(df, ["v"], t=2.0).collect()}
    assert out[5]["v_iqr"] == 1 and out[5]["v_z"] == 1
    assert all(out[i]["v_iqr"] == 0 for i in range(5))
    assert out[6]["v_z"] == 0


def test_exact_quantiles_match_spark_percentile(spark):
    import random

    from pyspark.sql import functions as F

    from cinelytics.operators import quantiles

    rnd = random.Random(7)
    # Made-up values: one hot group, a null group key, repeated values and nulls.
    rows = [("hot", float(rnd.randint(0, 50))) for _ in range(600)]
    rows += [(g, rnd.choice([None, float(rnd.randint(-5, 5))])) for g in ("a", "b", None) for _ in range(25)]
    rows += [("single", 4.0), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r["g"]: [round(x, 9) for x in r["q"]]
           for r in quantiles.exact_quantiles(df.withColumnRenamed("v", "value"), probs, ["g"], partitions=7).collect()}
    want = {r["g"]: [round(x, 9) for x in r["q"]] for r in df.groupBy("g").agg(
        F.percentile("v", F.array(*[F.lit(p) for p in probs])).alias("q")).collect() if r["q"] is not None}
    assert got == want
    overall = quantiles.column_quantiles(df, ["v"], [0.5])
    assert round(overall["v"][0], 9) == round(df.agg(F.percentile("v", F.lit(0.5))).first()[0], 9)


def test_sequential_iqr_cap_and_remove_match_numpy(spark):
    import numpy as np

    # Made-up columns, each with one extreme value in a different row.
    a = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 100.0, 5.0, 4.0]
    b = [10.0, 11.0, 12.0, 13.0, -90.0, 12.0, 11.0, 10.0, 12.0, 13.0]
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(zip(a, b))], "id int, a double, b double")

    def fence(v):
        q1, q3 = np.percentile(v, [25, 75])
        return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)

    capped, report = outliers.sequential_iqr(df, ["a", "b"], "cap")
    (alo, ahi), (blo, bhi) = fence(a), fence(b)
    got = {r["id"]: (r["a"], r["b"]) for r in capped.collect()}
    assert got == {i: (min(max(x, alo), ahi), min(max(y, blo), bhi)) for i, (x, y) in enumerate(zip(a, b))}
    assert report == {"a": sum(not alo <= x <= ahi for x in a), "b": sum(not blo <= y <= bhi for y in b)}

    kept, _ = outliers.sequential_iqr(df, ["a", "b"], "remove")
    rows = [(x, y) for x, y in zip(a, b) if alo <= x <= ahi]
    blo2, bhi2 = fence([y for _, y in rows])
    assert sorted((r["a"], r["b"]) for r in kept.collect()) == sorted((x, y) for x, y in rows if blo2 <= y <= bhi2)


def test_fusion_weights_follow_each_strategy():
    import pytest

    from cinelytics.jobs.models import fusion_weights_for

    preds = ["a", "b", "c"]
    assert fusion_weights_for("equal", preds) == pytest.approx({p: 1 / 3 for p in preds})
    pr = fusion_weights_for("priority", preds, priority={"a": 1.5, "b": 1.0, "c": 0.5, "unused": 9.0})
    assert pr == pytest.approx({"a": 0.5, "b": 1 / 3, "c": 0.5 / 3})
    perf = fusion_weights_for("performance", preds, r2={"a": 0.6, "b": -0.2, "c": 0.2})
    assert perf == pytest.approx({"a": 0.75, "b": 0.0, "c": 0.25})
    assert fusion_weights_for("performance", preds, r2={"a": -1.0, "b": None, "c": 0.0}) == pytest.approx({p: 1 / 3 for p in preds})
    with pytest.raises(ValueError):
        fusion_weights_for("priority", preds, priority={"a": 1.0})


def test_lasso_and_elastic_net_fit_a_linear_signal(spark):
    from cinelytics.operators import ml

    # Made-up rows: revenue = 3 * budget + 5, other base features constant, genre flags zero.
    rows = [{**{c: 1.0 for c in ml.MODEL_FEATURES}, "budget": float(b), "revenue": 3.0 * b + 5, "id": b} for b in range(1, 41)]
    df = spark.createDataFrame(rows)
    for name in ("lasso", "elastic_net"):
        model = ml.pipeline(ml.MODEL_FEATURES, ml.estimator(name, 0.01)).fit(df)
        table = ml.actual_vs_predicted(model.transform(df)).collect()
        assert max(abs(r["residual"]) for r in table) < 1.0, name
