"""Writers: replace a table, publish a layer, quarantine failing rows, export CSV.

Every table lives under the output folder (see
:func:`shelfscope.session.output_dir`) so it survives executor loss and can be
re-read by later jobs. Writes replace the whole table, so a rerun leaves the
same result; until a write has ended, readers find the version before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.session import output_path
from shelfscope.sources import versions


def write_version(df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of a table and return its place; :func:`versions.switch` makes it current."""
    slot = versions.free_slot(df.sparkSession, layer, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(output_path(df.sparkSession, layer, name, slot))
    return slot


def replace_table(df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the table ``name`` of a layer, in place of earlier contents."""
    versions.switch(df.sparkSession, layer, {name: write_version(df, layer, name, partition_by)})


def read_back(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """The current version of a stored table."""
    slots = versions.current_slots(spark, layer)
    if name not in slots:
        raise LookupError(f"no table {name} was stored in {output_path(spark, layer)}")
    return spark.read.parquet(output_path(spark, layer, name, slots[name][0]))


def quarantine(df: DataFrame, name: str) -> DataFrame:
    """Store failing rows of a check in the quarantine layer and return the stored table."""
    replace_table(df, "quarantine", name)
    return read_back(df.sparkSession, "quarantine", name)


def stamp_load_time(df: DataFrame, at=None) -> DataFrame:
    """Add ``created_at``: one load time shared by every row of a run."""
    stamp = F.lit(at).cast("timestamp_ntz") if at is not None else F.localtimestamp()
    return df.withColumn("created_at", stamp)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


def export_csv(df: DataFrame, layer: str, name: str) -> str:
    """Header CSV folder for downstream tools."""
    path = output_path(df.sparkSession, layer, name)
    df.write.mode("overwrite").option("header", True).csv(path)
    return path
