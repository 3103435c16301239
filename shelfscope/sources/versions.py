"""Which files an input consists of, and which version of a stored table is current.

What is reused between runs (models, stream progress) belongs to one version of
its input: the names, sizes and modification times of all its files. Files are
listed by Spark, so any store that Spark reads will do, and their contents stay
unread.

A stored table has two places, ``a`` and ``b``. A new version is written to the
one that isn't current, and a single small file then switches to it. Readers
see the old version or the new one, whole. Several tables of a layer can be
switched together. One writer at a time may replace a table.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.session import output_path
from shelfscope.sources.tables import table_path

FILES = "path string, length bigint, modified timestamp"


def input_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Path, length and modification time of every file below ``paths``."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
            .select("path", "length", F.col("modificationTime").alias("modified")))


def input_version(spark: SparkSession, base: str, tables: Iterable[str]) -> str:
    """A short name that changes whenever a file of the tables is changed, added or removed."""
    files = input_files(spark, *[table_path(base, table) for table in tables])
    row = files.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modified")),
                    F.bit_xor(F.xxhash64("modified", "path"))).first()
    return "-".join(f"{(value or 0) & (1 << 64) - 1:x}" for value in row)


def read_or_none(frame) -> DataFrame | None:
    """``frame()``, or None where its path doesn't exist. Other errors are raised."""
    try:
        return frame()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def growing_input(spark: SparkSession, home: str, *paths: str) -> str:
    """A folder below ``home`` for what is made from all files of ``paths`` so far.

    The files found are noted. New ones belong to the same folder; if a noted one is
    no longer there as it was, a new folder takes over.
    """
    schema = f"{FILES}, start int"
    noted = read_or_none(lambda: spark.read.schema(schema).parquet(f"{home}/files"))
    if noted is None:
        noted = spark.createDataFrame([], schema)
    start = noted.agg(F.max("start")).first()[0] or 0
    files = input_files(spark, *paths)
    known = noted.where(F.col("start") == start).drop("start")
    if known.exceptAll(files).head(1):
        start, known = start + 1, known.limit(0)
    new = files.exceptAll(known).withColumn("start", F.lit(start))
    if new.head(1):
        new.write.mode("append").parquet(f"{home}/files")
    return f"{home}/{start}"


def current_slots(spark: SparkSession, layer: str) -> dict[str, tuple[str, int]]:
    """For each table of a layer, the place of its current version and when it was switched to."""
    log = read_or_none(lambda: spark.read.schema("name string, slot string, at bigint").option("recursiveFileLookup", True)
                       .json(output_path(spark, layer, "switches")))
    if log is None:
        return {}
    latest = log.groupBy("name").agg(F.max(F.struct("at", "slot")).alias("last"))
    return {r["name"]: (r["last"]["slot"], r["last"]["at"]) for r in latest.collect()}


def free_slot(spark: SparkSession, layer: str, name: str) -> str:
    """The place for a table's next version."""
    return "b" if current_slots(spark, layer).get(name, ("b", 0))[0] == "a" else "a"


def switch(spark: SparkSession, layer: str, slots: dict[str, str]) -> None:
    """Make the versions at ``slots`` the current ones, all at once."""
    at = max([time.time_ns(), *(last + 1 for _, last in current_slots(spark, layer).values())])
    text = "\n".join(json.dumps({"name": name, "slot": slot, "at": at}) for name, slot in slots.items())
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(output_path(spark, layer, "switches", f"{at}-{uuid.uuid4().hex}"))
