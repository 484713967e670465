"""What steps over large tables leave on disk."""

from __future__ import annotations

from cinelytics.llm.suffix_dedup import remove_repeats
from cinelytics.sources.stages import written_once


def test_text_slices_go_once_passages_are_removed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cinelytics.llm.suffix_dedup.fresh_path", lambda _, name: str(tmp_path / name))
    shared = "A passage that both of these documents hold, word for word, made up here. "
    docs = spark.createDataFrame([(1, shared + "One."), (2, "Two. " + shared)], "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in remove_repeats(docs).collect()}
    assert left[1] == shared + "One." and len(left[2]) < 10
    assert not (tmp_path / "text_slices").exists()


def test_written_tables_are_packed_tightly(spark):
    table = written_once(spark.range(10), "packed")
    assert sorted(r["id"] for r in table.collect()) == list(range(10))
    assert all(f.endswith(".zstd.parquet") for f in map(str, table.inputFiles()))
