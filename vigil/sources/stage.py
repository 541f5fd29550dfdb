"""Where stage outputs live, and cutting lineage through them.

Stage tables (flagged, cleaned, the wide join) are written under a shared
folder that every executor can reach. That folder is the one the cluster names
in ``spark.checkpoint.dir`` (or set with ``SparkContext.setCheckpointDir``);
it is never a machine-local temporary folder, because executors and the
driver may sit on different hosts.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from vigil.sources.files import write_parquet


class StageDirMissing(RuntimeError):
    pass


def stage_root(spark: SparkSession) -> str:
    """The configured shared folder itself, the same for every session with these settings.

    It is ``spark.checkpoint.dir``, or else the folder given to
    ``SparkContext.setCheckpointDir``. A session on one machine may name
    neither; its tables then lie in its warehouse folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return posixpath.dirname(d.rstrip("/"))  # Spark adds a random subfolder for each session
    if not spark.sparkContext.master.startswith("local"):
        raise StageDirMissing(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder on "
            "shared storage; stage tables and stream state are kept there")
    return posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "vigil-checkpoints")


def shared_dir(spark: SparkSession) -> str:
    """The session's own checkpoint folder under :func:`stage_root`, made on first use."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(stage_root(spark))
    return spark.sparkContext.getCheckpointDir()


def stage_path(spark: SparkSession, *parts: str) -> str:
    """Where a saved table lies, for this session and all later ones."""
    return posixpath.join(stage_root(spark), "vigil", *parts)


def save_and_reload(spark: SparkSession, df: DataFrame, path: str,
                    partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the table at ``path`` (replacing it) and return the written table.

    Later steps read the files, so their plans start from a scan rather than
    the whole lineage, and a lost executor re-reads files instead of
    recomputing upstream stages.
    """
    write_parquet(df, path, partition_by)
    return spark.read.parquet(path)
