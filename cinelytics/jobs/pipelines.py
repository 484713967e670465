"""End-to-end jobs: full preprocessing, full feature engineering and the exploratory report.

Each job reads the raw tables and runs the matching chain from
``cinelytics.plans``. Stage tables go under ``stage_root``; pass the same root
again to resume a stopped run. Without one, a fresh folder of the session's
checkpoint directory is used, so a new run never picks up stale stages.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cinelytics.plans import eda, feature_table, preprocess
from cinelytics.session import scratch_path
from cinelytics.sources import StageStore, read_table


def _store(spark: SparkSession, name: str, stage_root: str | None) -> StageStore:
    return StageStore(spark, stage_root or scratch_path(spark, f"{name}/{uuid.uuid4().hex}"))


def preprocess_catalogue(spark: SparkSession, data_dir: str, stage_root: str | None = None,
                         as_of_year: int = 2026) -> DataFrame:
    """Cleaned, filled, feature-rich catalogue with rating-site summaries; saved with its validation report."""
    return preprocess.preprocess_catalogue(
        read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "credits"),
        read_table(spark, data_dir, "ml_movies"), read_table(spark, data_dir, "ratings"),
        _store(spark, "preprocess_catalogue", stage_root), as_of_year,
    )


def engineer_features(spark: SparkSession, data_dir: str, k: int = 25, as_of_year: int = 2026,
                      stage_root: str | None = None) -> DataFrame:
    """Standardised model features of every film, the ``k`` best by F statistic against revenue."""
    return feature_table.engineer_features(read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "credits"),
                                           _store(spark, "engineer_features", stage_root), k, as_of_year)


def eda_report(spark: SparkSession, data_dir: str, stage_root: str | None = None) -> DataFrame:
    """Descriptive, grouped, distribution, correlation and cluster sections over the cleaned films."""
    return eda.eda_report(read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "credits"),
                          _store(spark, "eda_report", stage_root))


def _components() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    from cinelytics.jobs import models, social, texts

    return {
        "preprocess": preprocess_catalogue,
        "eda": eda_report,
        "features": engineer_features,
        "text": texts.text_analysis,
        "social": social.social_features,
        "modelling": models.train_and_compare,
        "fusion": models.fuse_predictions,
    }


COMPONENT_ORDER = ["preprocess", "eda", "features", "text", "social", "modelling", "fusion"]


def run_component(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One pipeline component by name; an unknown name is an error."""
    comps = _components()
    if name not in comps:
        raise ValueError(f"unknown component {name!r}; known: {', '.join(COMPONENT_ORDER)}")
    return comps[name](spark, data_dir)


def run_pipeline(spark: SparkSession, data_dir: str, output_root: str, names: list[str] | None = None) -> dict[str, str]:
    """Run components in order, writing each result under ``output_root/<name>``; returns the paths.

    A component whose output folder is already complete is skipped, so a stopped
    run picks up at the first unfinished component.
    """
    store = StageStore(spark, output_root)
    done = {}
    for name in names or COMPONENT_ORDER:
        store.run(name, lambda n=name: run_component(spark, data_dir, n))
        done[name] = store.path(name)
    return done
