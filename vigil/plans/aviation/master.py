"""One record per key from rows that repeat or contradict each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def master_records(flagged: DataFrame, key: str) -> DataFrame:
    """``record`` (a struct of the raw columns), ``n_rows`` and ``n_conflicts`` for each non-NULL ``key``.

    ``flagged`` holds raw text columns and a flag ``qa_<column>`` for each. Every
    column is settled by itself: a text that passes its flag on some row goes
    before one that never does, then the text on most rows wins, then the first by
    code point. It is NULL only where all rows are. ``n_conflicts`` counts the columns with
    more than one text. Texts are counted before the shuffle, so many copies of
    a row cost no more than one.
    """
    raw = [c for c in flagged.columns if not c.startswith("qa_")]
    cells = F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).alias("text"), F.col(f"qa_{c}").isNull().alias("passes"))
                      for i, c in enumerate(raw)])
    texts = (flagged.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.inline(cells))
             .groupBy("key", "place", "text").agg(F.count("*").alias("n"), F.max("passes").alias("passes")))
    first = F.min(F.when(F.col("text").isNotNull(), F.struct((~F.col("passes")).alias("fails"), (-F.col("n")).alias("less"), "text")))
    settled = texts.groupBy("key", "place").agg(first["text"].alias("text"), F.count("text").alias("texts"), F.sum("n").alias("rows"))
    record = F.struct(*[F.max(F.when(F.col("place") == i, F.col("text"))).alias(c) for i, c in enumerate(raw)])
    return settled.groupBy("key").agg(record.alias("record"), F.max("rows").alias("n_rows"),
                                      F.count_if(F.col("texts") > 1).cast("int").alias("n_conflicts")).drop("key")
