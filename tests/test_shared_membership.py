"""Influence in a network of shared groups against a dense solution."""

from __future__ import annotations

import os

import numpy as np
import pytest

from cinelytics.jobs import social
from cinelytics.operators import shared_membership
from cinelytics.operators.shared_membership import influence
from cinelytics.sources.stages import written_in_buckets


def dense_influence(pairs: set[tuple]) -> dict:
    members, teams = sorted({m for m, _ in pairs}), sorted({t for _, t in pairs})
    held = np.zeros((len(members), len(teams)))
    for member, team in pairs:
        held[members.index(member), teams.index(team)] = 1
    passed = (held / held.sum(0)) @ (held / held.sum(1)[:, None]).T
    values = np.linalg.solve(np.eye(len(members)) - 0.85 * passed, np.full(len(members), 0.15 / len(members)))
    return dict(zip(members, values))


def test_influence_equals_a_dense_solution(spark):
    pick = np.random.default_rng(2)
    # Made-up casts: one actor is nearly everywhere, two have the same films, one is alone.
    pairs = {(f"a{min(int(pick.exponential(6)), 40)}", int(t)) for t in pick.integers(0, 30, 200)} | {("star", t) for t in range(28)}
    pairs |= {(twin, t) for twin in ("twin1", "twin2") for t in (3, 8)} | {("alone", 99)}
    rows = influence(spark.createDataFrame(sorted(pairs), "member string, team long").repartition(3)).collect()
    found, wanted = {r.member: r.influence for r in rows}, dense_influence(pairs)
    assert found == pytest.approx(wanted, rel=1e-7) and sum(found.values()) == pytest.approx(1)
    assert found["twin1"] == pytest.approx(found["twin2"]) and {r.member: r.groups for r in rows}["star"] == 28


def test_actor_influence_of_all_credits(spark, small_dir):
    rows = social.actor_network_influence(spark, small_dir).collect()
    cast = social.films.distinct_credits(spark.read.parquet(os.path.join(small_dir, "credits.parquet")))
    pairs = {(name, r.id) for r in cast.select("id", social.lists.cast_names(cast["cast"]).alias("names")).collect() for name in r.names}
    assert {r.actor: r.influence for r in rows} == pytest.approx(dense_influence(pairs), rel=1e-7)


def test_nobody(spark):
    assert influence(spark.createDataFrame([], "member string, team long")).count() == 0


def test_links_stay_in_their_buckets(spark, monkeypatch):
    plans = []

    def noted(df, name, column):
        plans.append((name, df._jdf.queryExecution().executedPlan().toString()))
        return written_in_buckets(df, name, column)

    monkeypatch.setattr(shared_membership, "written_in_buckets", noted)
    influence(spark.createDataFrame([("a", 1), ("b", 1), ("b", 2)], "member string, team long"), close=0.5)
    last = plans[-1]
    # Sums by group and sums by member are all that a round moves.
    assert last[0] == "influence/state" and last[1].count("Exchange hashpartitioning") <= 2
