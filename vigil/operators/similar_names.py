"""Texts that differ by few edits, found without comparing every pair."""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDITS, PARTS = 2, 4


def close_pairs(texts: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``edits`` for each pair of different values in the one column that are at most ``EDITS`` edits apart.

    An edit inserts, removes or replaces a character. Each text is cut into
    four parts. Two edits leave two of them as they were, moved by no more than
    the edits before them can explain. So the longer text of a pair holds two
    parts of the shorter one in one of a few places, and only texts that share
    half of their characters this way are compared.
    """
    texts = texts.toDF("text").dropna().distinct()
    steps = range(-EDITS, EDITS + 1)
    moves = [(one, two, longer) for one, two, longer in product(steps, steps, range(EDITS + 1))
             if abs(one) + abs(two - one) + abs(longer - two) <= EDITS]
    a = _keys(texts, [(0, 0, 0)]).withColumnRenamed("text", "a")
    b = _keys(texts, moves).withColumnRenamed("text", "b")
    return (a.join(b, ["size", "part_1", "part_2", "text_1", "text_2"])
            .where((F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))).select("a", "b").distinct()
            .select("a", "b", F.levenshtein("a", "b", EDITS).alias("edits")).where("edits >= 0"))


def _keys(texts: DataFrame, moves: list[tuple[int, int, int]]) -> DataFrame:
    """Every two parts of a text that is ``longer`` characters shorter, read from ``text`` at places moved by so much."""
    names = ("part_1", "part_2", "move_1", "move_2", "longer")
    cases = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, (*parts, *move), strict=True)])
                      for parts in combinations(range(PARTS), 2) for move in moves])
    keys = texts.select("text", F.inline(cases)).withColumn("size", F.length("text") - F.col("longer")).where("size >= 0")
    for i in "12":
        start, end = (F.floor(F.col("size") * (F.col(f"part_{i}") + k) / PARTS).cast("int") for k in (0, 1))
        keys = keys.withColumns({f"start_{i}": start + F.col(f"move_{i}"), f"width_{i}": end - start}).where(
            (F.col(f"start_{i}") >= 0) & (F.col(f"start_{i}") + F.col(f"width_{i}") <= F.length("text"))).withColumn(
            f"text_{i}", F.substring("text", F.col(f"start_{i}") + 1, F.col(f"width_{i}")))
    return keys.select("text", "size", "part_1", "part_2", "text_1", "text_2")


def spelling_variants(spellings: DataFrame) -> DataFrame:
    """Pairs of values in the one column that probably mean the same, and on how many rows each stands.

    Case and white space don't count as edits. ``spelling_a`` is the one on more
    rows. NULL and blank values take no part.
    """
    plain = F.trim(F.regexp_replace(F.lower("spelling"), r"[ \t\r\n]+", " "))
    counted = (spellings.toDF("spelling").groupBy("spelling").agg(F.count("*").alias("n"))
               .withColumn("form", plain).where("form != ''"))
    forms = close_pairs(counted.select("form"))
    a = counted.select(F.col("form").alias("a"), F.struct("n", "spelling").alias("one"))
    b = counted.select(F.col("form").alias("b"), F.struct("n", "spelling").alias("two"))
    same = a.join(b, F.col("a") == F.col("b")).where("one.spelling < two.spelling").select("one", "two", F.lit(0).alias("edits"))
    pairs = same.unionByName(forms.join(a, "a").join(b, "b").select("one", "two", "edits"))
    first = (F.col("one.n") > F.col("two.n")) | ((F.col("one.n") == F.col("two.n")) & (F.col("one.spelling") < F.col("two.spelling")))
    a, b = F.when(first, F.col("one")).otherwise(F.col("two")), F.when(first, F.col("two")).otherwise(F.col("one"))
    return pairs.select(a.alias("a"), b.alias("b"), "edits").select(
        F.col("a.spelling").alias("spelling_a"), F.col("b.spelling").alias("spelling_b"), "edits",
        F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b"))
