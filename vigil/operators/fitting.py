"""A straight line that gross errors hardly bend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.sources.stage import shared_dir


def robust_line(points: DataFrame, limit: float, precision: float = 1e-6, most_passes: int = 500) -> tuple[float, float] | None:
    """Intercept and slope of the line with the smallest Huber cost over ``points`` (x and y); None if all x are equal.

    The cost is the square of a distance up to ``limit`` and grows in proportion
    beyond. Each pass is a least-squares fit, computed by one aggregate, in which
    a far point weighs ``limit`` over its distance from the last line; this nears
    the best line until it moves less than ``precision`` anywhere in the data. Equal
    points are counted once before.
    """
    shared_dir(points.sparkSession)
    counted = points.select(*[F.col(f"`{c}`").cast("double").alias(n) for c, n in zip(points.columns, "xy", strict=True)]).dropna()
    counted = counted.groupBy("x", "y").agg(F.count("*").alias("n")).checkpoint()
    middle, low, high = counted.agg(F.avg("x"), F.min("x"), F.max("x")).first()
    if low is None or low == high:
        return None
    x = F.col("x") - middle
    at, slope = None, 0.0
    for _ in range(most_passes):
        weight = F.col("n")
        if at is not None:
            away = F.abs(F.col("y") - at - slope * x)
            weight = F.when(away > limit, weight * limit / away).otherwise(weight)
        w, wx, wy, wxx, wxy = counted.agg(*[F.sum(weight * c) for c in (F.lit(1), x, F.col("y"), x * x, x * F.col("y"))]).first()
        new_slope = (w * wxy - wx * wy) / (w * wxx - wx * wx)
        new_at = (wy - new_slope * wx) / w
        moved = None if at is None else max(abs(new_at - at + (new_slope - slope) * (end - middle)) for end in (low, high))
        at, slope = new_at, new_slope
        if moved is not None and moved < precision:
            break
    return at - slope * middle, slope
