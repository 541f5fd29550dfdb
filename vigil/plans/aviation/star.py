"""The wide flight table: each flight with its origin, destination and plane.

Airports and planes are reference tables that grow far slower than flights,
so after a size check each is broadcast and the fact side is never
shuffled for the join. Beyond the bound the join falls back to a sort-merge
join, where adaptive execution splits the skewed partitions (one origin
carries a tenth of all flights).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.columns import prefix_columns
from vigil.operators.joins import DEFAULT_BROADCAST_KB, own_stage, size_checked_broadcast


def join_roles(flights: DataFrame, airports: DataFrame, planes: DataFrame,
               flights_prefix: str = "flights_", max_broadcast_kb: int = DEFAULT_BROADCAST_KB) -> DataFrame:
    """Left-join prefixed flights to airports as origin and destination and to planes.

    Equality is exact; NULL keys match nothing; several matches give several
    rows; unmatched flights keep one row with NULLs on that side.
    """
    airports, planes = (size_checked_broadcast(df, max_broadcast_kb) for df in (airports, planes))
    out = prefix_columns(own_stage(flights), flights_prefix)
    for role, dimension, key in (("origin", airports, "faa"), ("dest", airports, "faa"), ("planes", planes, "tailnum")):
        column = "tailnum" if role == "planes" else role
        out = out.join(prefix_columns(dimension, f"{role}_"), F.col(f"{flights_prefix}{column}") == F.col(f"{role}_{key}"), "left")
    return out


def flight_star(clean_flights: DataFrame, clean_airports: DataFrame,
                clean_planes: DataFrame) -> DataFrame:
    """Cleaned flights with their cleaned origin, destination and plane, all columns prefixed."""
    return join_roles(clean_flights, clean_airports, clean_planes)


def quality_star(flagged_flights: DataFrame, flagged_airports: DataFrame,
                 flagged_planes: DataFrame) -> DataFrame:
    """Flight flags with the flags of the origin, destination and plane rows they match."""
    flight_flags = [c for c in flagged_flights.columns if c.startswith("qa_")]
    f = flagged_flights.select("origin", "dest", "tailnum", *flight_flags)
    a = flagged_airports.select("faa", *[c for c in flagged_airports.columns if c.startswith("qa_")])
    p = flagged_planes.select("tailnum", *[c for c in flagged_planes.columns if c.startswith("qa_")])
    joined = join_roles(f, a, p)
    keep = [c for c in joined.columns if "qa_" in c]
    return joined.select(*keep)
