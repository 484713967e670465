"""Links between slightly different titles, against comparing every title with every other."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cinelytics.jobs.title_links import approximate_title_match, keyed_titles, spoken_title
from cinelytics.operators.close_keys import SHORT, close_pairs


def test_close_pairs_equal_a_comparison_of_all(spark):
    pick = random.Random(5)
    texts = {"", "a", "ab", "ba", "é€😀", "é😀"}
    for length in [3, 6, 11, *range(SHORT - 3, SHORT + 6), 300]:
        for _ in range(3):
            text = [pick.choice("abcé😀") for _ in range(length)]
            texts.add("".join(text))
            for _ in range(4):
                changed = list(text)
                for _ in range(pick.randint(1, 3)):
                    at = pick.randrange(len(changed))
                    changed[at:at + pick.randint(0, 1)] = pick.choice(["", "x", "a"])
                texts.add("".join(changed))
    ordered = sorted(texts)
    left, right = (spark.createDataFrame([(t,) for t in part], "key string") for part in (ordered, ordered[::2]))
    for edits in (0, 1, 2):
        every = left.select(F.col("key").alias("left")).crossJoin(right.select(F.col("key").alias("right")))
        expected = every.withColumn("distance", F.levenshtein("left", "right")).where(F.col("distance") <= edits)
        assert sorted(map(tuple, close_pairs(left, right, edits).collect())) == sorted(map(tuple, expected.collect()))


def test_films_link_to_the_closest_title(spark, data_dir):
    site, films = (t.toPandas() for t in keyed_titles(spark, data_dir))
    pairs = spark.createDataFrame(site[["key"]].dropna().drop_duplicates().rename(columns={"key": "a"})).crossJoin(
        spark.createDataFrame(films[["key"]].dropna().drop_duplicates().rename(columns={"key": "b"})))
    near = pairs.withColumn("d", F.levenshtein("a", "b")).where("d <= 2").toPandas()
    partners = {}
    for a, b, d in near.itertuples(index=False):
        numbers = ["".join(c for c in text if c in "0123456789") for text in (a, b)]
        if a and b and 5 * d <= max(len(a), len(b)) and numbers[0] == numbers[1]:
            partners.setdefault(a, []).append((b, d))
    rows = {key: list(zip(group.id, group.year)) for key, group in films.groupby("key")}
    expected = {}
    for movie, key, year in site.itertuples(index=False):
        fits = [(d, 2 if -1 in (year, other) else abs(year - other), film) for b, d in partners.get(key, []) for film, other in rows[b]
                if -1 in (year, other) or abs(year - other) <= 1]
        expected[movie] = (min(fits)[2], min(fits)[0]) if fits else (None, None)
    found = approximate_title_match(spark, data_dir).collect()
    assert len(found) == len(site) and {r.movie_id: (r.film_id, r.distance) for r in found} == expected


def test_slight_differences_link_and_others_do_not(spark, tmp_path):
    # Titles made up for the test.
    films = [(1, "The Quiet Harbor", None, "2001-05-01"), (2, "The Quiet Harbor", None, "2003-05-01"), (3, "Night Train 2", None, "2005-01-01"),
             (4, " ", "Été à Lyon", None), (5, "Cats", None, "2010-01-01"), (6, None, None, "2010-01-01"), (9, "The Quiet Harbors", None, "2002-02-02")]
    spark.createDataFrame(films, "id long, title string, original_title string, release_date string").write.parquet(str(tmp_path / "movies.parquet"))
    site = {1: "Quiet Harbour, The (2002)", 2: "Quiet Harbor, The (2004)", 3: "Night Train 3 (2005)", 4: "Ete à Lyon", 5: "Rats (2010)", 6: "",
            7: "the quiet harbor", 8: "The Quiet Harbor (1980)", 9: "Nigth Train 2 (2006)"}
    spark.createDataFrame(list(site.items()), "movie_id long, title string").write.parquet(str(tmp_path / "ml_movies.parquet"))
    found = {r.movie_id: (r.film_id, r.distance) for r in approximate_title_match(spark, str(tmp_path)).collect()}
    none = (None, None)
    assert found == {1: (1, 1), 2: (2, 0), 3: none, 4: (4, 2), 5: none, 6: none, 7: (1, 0), 8: none, 9: (3, 2)}


def test_articles_move_to_the_front(spark):
    given = ["Harbor,  The (1999)", " the HARBOR ", "Bell, A", "Theatre, an", "Lathe", None, " "]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(given)], "i int, t string")
    assert [r.k for r in table.select("i", spoken_title(F.col("t")).alias("k")).orderBy("i").collect()] == [
        "the harbor", "the harbor", "a bell", "an theatre", "lathe", None, ""]
