"""Spark session settings and the shared work folder.

``build_session`` gives the settings the jobs are tuned for: UTC session time,
adaptive execution with skew-join splitting, and co-partitioned joins on a
subset of their keys, so that plies, clocks and games hashed on ``uuid`` meet
without a second shuffle.

Jobs that write tables or cut lineage use the folder that the cluster names in
``spark.checkpoint.dir``; nothing is written to a machine-local folder.
"""

from __future__ import annotations

import uuid as _uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Column expressions skip call-site capture: plans of ~100 measures build in half the time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app: str = "rookery", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def share_game_shuffles(spark: SparkSession) -> None:
    """Give any session the setting that lets plies, clocks and games hashed on ``uuid`` meet as they are.

    Without it Spark shuffles every ply three more times: twice to join on the
    move number, once for the views of a game.
    """
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error if the cluster names none."""
    found = None
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return found


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{_uuid.uuid4().hex[:12]}"
