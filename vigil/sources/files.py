"""Readers and writers for the raw tables and the stage outputs.

Raw inputs are read with their declared schema, so a file binds to known
column names and types and no job depends on schema inference. Stage outputs
are Parquet directories written with ``overwrite``, replacing the previous
version of that table.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigil.sources.schemas import RAW_SCHEMAS


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Header CSV bound to ``schema`` by position; unparsable cells become NULL."""
    return spark.read.csv(path, header=True, schema=schema, mode="PERMISSIVE")


def read_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with every column read as text."""
    return spark.read.csv(path, header=True, inferSchema=False)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if schema is not None:
        df = df.select(*[F.col(f.name) for f in schema.fields])
    return df


# Session setting for the least number of tasks that a scan is cut into, where its size allows.
MIN_SCAN_TASKS = "spark.sql.files.minPartitionNum"

# Tasks of a scan for each task slot.
TASKS_PER_SLOT = 4


@contextmanager
def even_scans(spark: SparkSession) -> Iterator[None]:
    """Scans that run meanwhile are cut into several tasks for each slot; a session's own setting stands.

    Spark may cut a table into just more tasks than there are slots. One or two
    long tasks then run last while all other slots wait.
    """
    if spark.conf.get(MIN_SCAN_TASKS, None):
        yield
        return
    spark.conf.set(MIN_SCAN_TASKS, str(TASKS_PER_SLOT * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.unset(MIN_SCAN_TASKS)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a stage output, replacing the previous version of that table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with even_scans(df.sparkSession):
        writer.parquet(path)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One (path, content) row per file."""
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")))


def sql_over_views(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Register each table as a temporary view under its keyword name, then run ``text``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


# Session setting naming the format of raw tables: ``parquet`` (default) or ``csv``.
RAW_FORMAT_CONF = "vigil.raw.format"


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under a folder holding one ``name.<fmt>`` per table."""
    return os.path.join(base_dir, f"{name}.{fmt}")


def spread_input(df: DataFrame) -> DataFrame:
    """Round-robin a scan over all task slots when it arrives in fewer splits than slots.

    A large table stored as a few big row groups scans as a few tasks, leaving
    most cores idle for every narrow step that follows. On a cluster reading
    many files the split count already exceeds the slots and nothing changes.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def load_raw(spark: SparkSession, base_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read raw table ``name`` from ``base_dir`` with its declared schema and column order.

    ``spread`` is for fact tables: see :func:`spread_input`.
    """
    fmt = spark.conf.get(RAW_FORMAT_CONF, "parquet")
    schema = RAW_SCHEMAS[name]
    if fmt == "csv":
        # Text tables bind every column as text by the declared order; census binds its
        # declared types, so cells that do not parse become NULL.
        df = read_csv_typed(spark, table_path(base_dir, name, "csv"), schema)
    else:
        df = read_parquet(spark, table_path(base_dir, name), schema)
    return spread_input(df) if spread else df
