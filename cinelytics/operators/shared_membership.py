"""Influence in a network of members who share groups, such as actors who share films."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.sources.stages import written_in_buckets, written_once


def influence(memberships: DataFrame, passed_on: float = 0.85, close: float = 1e-10) -> DataFrame:
    """(member, groups, influence) from distinct pairs (member, team) without nulls.

    Every member gets an equal part of ``1 - passed_on``. The rest of each member's influence is
    dealt evenly over its groups, and from each group evenly over its members. That is a linear
    system with one solution, which sums to 1.

    Influence moves from members to groups and back, so no pair of members is ever formed. Plain
    repetition would need some 140 rounds; steps of Chebyshev's method, which fit the range of
    the system's eigenvalues, need about 30. Each round's values are written, so a lost executor
    costs one round at most.

    Members go by numbers, and the links lie in buckets by member and once more by group. A round
    moves two sums for each link at most, never the links themselves.
    """
    members = written_once(memberships.groupBy("member").agg(F.count("*").alias("groups")).withColumn("number", F.monotonically_increasing_id()), "influence/members")
    count = members.count()
    if not count:
        return members.select("member", "groups", F.lit(0.0).alias("influence"))
    numbered = memberships.join(members.select("member", "number"), "member").select("number", "team")
    by_member = written_in_buckets(numbered, "influence/links", "number")
    by_team = written_in_buckets(by_member.repartition("team"), "influence/links", "team")
    teams = written_in_buckets(by_team.groupBy("team").agg(F.count("*").alias("size")), "influence/teams", "team")

    def dealt(state: DataFrame) -> DataFrame:
        """(number, got): what the steps of all members bring each one over their groups."""
        given = by_member.join(state.select("number", (F.col("step") / F.col("groups")).alias("given")), "number")
        held = given.groupBy("team").agg(F.sum("given").alias("held")).join(teams, "team").select("team", (F.col("held") / F.col("size")).alias("share"))
        return by_team.join(held, "team").groupBy("number").agg(F.sum("share").alias("got"))

    # Eigenvalues of the system lie between these bounds.
    low, high = 1 - passed_on, 1.0
    middle, half = (high + low) / 2, (high - low) / 2
    own = F.lit((1 - passed_on) / count)
    # With nothing known yet, all that is missing is each member's own part.
    first = members.select("number", "groups", F.lit(0.0).alias("influence"), own.alias("missing"), (own / middle).alias("step"))
    state = written_in_buckets(first.repartition("number"), "influence/state", "number")
    ratio, error = half / middle, 1.0
    narrowing = (high**0.5 - low**0.5) / (high**0.5 + low**0.5)
    while error > close:
        following = 1 / (2 * middle / half - ratio)
        missing = F.col("missing") - F.col("step") + passed_on * F.col("got")
        moved = state.join(dealt(state), "number").select("number", "groups", (F.col("influence") + F.col("step")).alias("influence"), missing.alias("missing"), "step")
        state = written_in_buckets(moved.withColumn("step", following * ratio * F.col("step") + 2 * following / half * F.col("missing")), "influence/state", "number")
        ratio, error = following, error * narrowing
    return members.select("member", "number").join(state, "number").select("member", "groups", "influence")
