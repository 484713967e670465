"""Session helpers: building a session and locating the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "cinelytics") -> SparkSession:
    """Return a session configured the way the jobs expect (UTC, AQE on, UI off)."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session that names none gets a fresh folder, created once and
    recorded in the session. On a cluster a folder of the driver's machine would
    be invisible to the executors, so a missing setting is an error there.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    master = spark.sparkContext.master
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise ValueError(f"spark.checkpoint.dir must name a shared folder when the master is {master}")
    path = tempfile.mkdtemp(prefix="cinelytics-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A sub-path of the shared checkpoint folder, the same for every call with one name."""
    return os.path.join(checkpoint_dir(spark), name)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new sub-path of the shared checkpoint folder that no other call gets."""
    return scratch_path(spark, f"{name}/{uuid.uuid4().hex}")
