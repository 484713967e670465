"""Refreshing a stored catalogue, on rows made up here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinelytics.jobs.refresh import refresh_catalogue
from cinelytics.sources.versions import VersionedTable

COLUMNS = "title string, id long, tagline string, vote_count long"


@pytest.fixture
def catalogue(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "films"))
    table.write(spark.createDataFrame([("A", 1, None, 5), ("B", 2, "", 5), ("C", 3, "x", 5), ("C", 3, "x", 5), ("D", 4, None, 5)], COLUMNS))
    return table


def export(spark):
    return spark.createDataFrame([("A", 1, None, 5), ("B", 2, None, 6), ("E", 5, None, None), ("E", 5, None, None), ("d", 4, None, 5)], COLUMNS).repartition(4)


def rows(table):
    return sorted(map(tuple, table.collect()), key=repr)


def test_refresh_reports_and_writes_all_changes(spark, catalogue):
    found = {r.id: (r.change, r.changed_columns) for r in refresh_catalogue(catalogue, export(spark)).collect()}
    assert found == {1: ("unchanged", []), 2: ("changed", ["tagline", "vote_count"]), 3: ("kept", []), 4: ("changed", ["title"]), 5: ("added", [])}
    refreshed = [("A", 1, None, 5), ("B", 2, None, 6), ("C", 3, "x", 5), ("E", 5, None, None), ("d", 4, None, 5)]
    assert rows(catalogue.read()) == sorted(refreshed, key=repr) and catalogue.read().columns == ["title", "id", "tagline", "vote_count"]
    # A second refresh finds nothing new and writes nothing.
    versions = catalogue.versions()
    assert {r.change for r in refresh_catalogue(catalogue, export(spark)).collect()} == {"unchanged", "kept"}
    assert catalogue.versions() == versions and len(versions) == 2


def test_a_write_that_breaks_off_is_never_seen(spark, catalogue):
    before, reader = rows(catalogue.read()), catalogue.read()

    def fails_late(batches):
        for batch in batches:
            yield batch
        raise RuntimeError("made up: the task is lost after its rows were written")

    with pytest.raises(Exception, match="made up"):
        catalogue.write(export(spark).mapInArrow(fails_late, COLUMNS))
    assert len(catalogue.versions()) == 1 and rows(catalogue.read()) == before
    refresh_catalogue(catalogue, export(spark))
    assert len(catalogue.versions()) == 2
    # What was opened before the refresh still reads the version it began with.
    assert rows(reader) == before


def test_other_columns_are_an_error(spark, catalogue):
    with pytest.raises(ValueError):
        refresh_catalogue(catalogue, export(spark).withColumn("more", F.lit(1)))
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, catalogue.root + "-none").read()
