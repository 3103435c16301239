"""Session helpers: a tuned builder, the checkpoint folder and the output folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings that the jobs rely on: adaptive execution (runtime join choice, skew
# splitting, partition coalescing), UTC wall-clock and Arrow transfer.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "shelfscope", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder where jobs write checkpoints.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir``). Only a
    local-mode session without one gets a fresh temporary folder of its own;
    a cluster session without one is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="shelfscope-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


OUTPUT_SETTING = "spark.shelfscope.outputDir"


def output_dir(spark: SparkSession) -> str:
    """The folder of tables, models and stream progress, the same in every session.

    It is named by ``spark.shelfscope.outputDir``; without that, it lies in the
    folder that ``spark.checkpoint.dir`` names (not in the one of this session,
    which Spark makes anew below it each time). Only a local session with
    neither setting uses a temporary folder, which later sessions won't find.
    """
    named = spark.conf.get(OUTPUT_SETTING, None)
    if named:
        return named.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None)
    return f"{shared.rstrip('/')}/shelfscope" if shared else shared_dir(spark)


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the output folder, e.g. ``output_path(spark, "marts", name)``."""
    return "/".join([output_dir(spark), *parts])
