"""From raw documents to packed training sequences, in five stages.

Each stage takes all rows that the one before it kept, written as Parquet in
between. A run that was stopped goes on behind the last finished stage if it is
given the same folder for its tables again. All but the last stage return the
columns of ``documents``.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.credentials import mask_secrets
from vigil.llm.importance import select_by_importance
from vigil.llm.near_texts import near_duplicate_texts
from vigil.llm.packing import pack_documents
from vigil.llm.passages import remove_repeated_passages
from vigil.llm.queries import default_vocabulary
from vigil.sources.stage import shared_dir

PASSAGE_WORDS = 50


def _on_texts(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``step`` to ids and texts while all other columns wait aside, whatever their names."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    aside = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)])
    done = step(docs.select("doc_id", "text", aside.alias("aside")))
    return done.select(*[F.col("aside")[f"c{others.index(c)}"].alias(c) if c in others else c for c in docs.columns])


def _measured(docs: DataFrame) -> DataFrame:
    """Keep ``n_chars`` true after the text has changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out what reads unlike the documents labelled good."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return _on_texts(docs, lambda texts: select_by_importance(texts, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares four fifths of its five-word shingles."""
    copies = near_duplicate_texts(docs.select("doc_id", "text")).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of ``PASSAGE_WORDS`` words and more that an earlier document already has."""
    return _measured(_on_texts(docs, lambda texts: remove_repeated_passages(texts, PASSAGE_WORDS)))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in the place of passwords and keys."""
    return _measured(mask_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents' tokens out in training sequences."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality classifier", select_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("secret scans", hide_secrets),
    ("best-fit packing", pack_sequences),
]


def _finished(spark: SparkSession, note: str) -> str | None:
    """The table that a finished stage noted down, if there is one."""
    try:
        return spark.read.parquet(note).agg(F.min("table")).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def run(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``folder``.

    The stages' tables stay in ``target``, by default a new folder in the shared
    checkpoint folder. Stages already finished there are read, not repeated, so
    use a new ``target`` for other documents.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = target or posixpath.join(shared_dir(spark), f"corpus-{uuid.uuid4().hex}")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = posixpath.join(target, f"{number}-{name.replace(' ', '-')}")
        table = _finished(spark, f"{path}-finished")
        if table is None:
            table = f"{path}-{uuid.uuid4().hex}"  # nothing that a stopped run left is touched
            stage(spark, docs, folder).write.parquet(table)
            spark.createDataFrame([(table,)], "table string").coalesce(1).write.mode("append").parquet(f"{path}-finished")
        docs = spark.read.parquet(table)
    return docs
