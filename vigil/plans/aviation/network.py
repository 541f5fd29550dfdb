"""Flights seen together: what one flight hands on to the next, and where a traveller gets to in a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.text import is_null_or_empty, to_int
from vigil.operators.fitting import robust_line
from vigil.operators.nearest import nearest_other
from vigil.sources.stage import shared_dir

# Hot groups of flights without a known plane are spread over this many partitions.
UNKNOWN_PLANE_PARTS = 4096


def late_aircraft(flights: DataFrame) -> DataFrame:
    """Each late departure of ``flights`` (cleaned) with the delay its plane brought from the flight before.

    The flight before is the plane's latest one that departed earlier on the
    same calendar day, the more delayed one where two departed together. A plane
    brings at most as much delay as the departure has; early arrivals bring
    none. NULL where plane or departure time is unknown.
    """
    at, plane = F.col("dep_datetime"), F.col("tailnum")
    known = ~(is_null_or_empty(plane) | (plane == "NA")) & at.isNotNull()
    # A window needs its group in one task, which a day of one plane always fits; unknown planes have no such bound.
    part = F.when(~known, F.pmod(F.xxhash64("flight", "origin", "dest", "dep_delay", at), F.lit(UNKNOWN_PLANE_PARTS)))
    minute = F.hour(at) * 60 + F.minute(at)
    earlier = (Window.partitionBy("tailnum", F.to_date(at), part).orderBy(minute)
               .rangeBetween(Window.unboundedPreceding, -1))
    before = F.when(known, F.max(F.struct("dep_datetime", "arr_delay")).over(earlier))
    inherited = F.when(known, F.greatest(F.lit(0), F.least("dep_delay", F.coalesce("before.arr_delay", F.lit(0)))))
    columns = ["carrier", "flight", "tailnum", "origin", "dest", "dep_datetime", "dep_delay"]
    return flights.select(*columns, "arr_delay").withColumn("before", before).where(F.col("dep_delay") > 0).select(
        *columns, F.col("before.dep_datetime").alias("previous_departure"),
        F.col("before.arr_delay").alias("previous_arr_delay"), inherited.alias("inherited_delay"))


def nearest_alternates(airports: DataFrame) -> DataFrame:
    """The nearest other airport of each in ``airports`` (cleaned), by great-circle distance."""
    placed = airports.where(~is_null_or_empty("faa") & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    return nearest_other(placed.select("faa", "lat", "lon")).toDF("faa", "nearest_faa", "distance_miles")


def earliest_arrivals(flights: DataFrame, airports: DataFrame, start: str) -> DataFrame:
    """How early each airport can be reached from ``start`` on each day, by timetable, and with how few flights.

    Both tables are cleaned ones. Every flight of a journey departs on the same
    local date, at or after the arrival of the one before; delays are ignored.
    Airports without one clear time zone can be reached, but not left.

    The search goes flight by flight: the k-th step extends the journeys that
    became faster in the step before, so the step in which an arrival stops
    improving is its smallest number of flights. Flights are dealt out once by day and
    origin and kept so, which unlike a checkpoint lets each step find them without
    another shuffle; only the arrivals that changed are sent to them.
    """
    shared_dir(flights.sparkSession)
    zones = airports.groupBy(F.col("faa").alias("origin")).agg(F.min("tz").alias("tz"), F.max("tz").alias("most")).where(
        "tz = most and tz between -11 and 14").drop("most")
    begin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    leaves = F.timestamp_diff("SECOND", begin, F.col("dep_datetime")) - F.round(F.col("tz") * 3600).cast("long")
    legs = (flights.where("dest is not null and dep_datetime is not null and air_time >= 0").join(zones, "origin")
            .select(F.to_date("dep_datetime").alias("day"), "origin", "dest", leaves.alias("leaves"), "air_time")
            .select("day", "origin", "dest", "leaves", (F.col("leaves") + 60 * F.col("air_time")).alias("arrives"))
            .where(F.col("dest") != start)
            .repartition(int(flights.sparkSession.conf.get("spark.sql.shuffle.partitions")), "day", "origin").persist())
    fresh = legs.where(F.col("origin") == start)
    reached, step = legs.select("day", "dest", F.lit(None).cast("long").alias("arrival"), F.lit(0).alias("n_flights")).where("false"), 0
    while True:
        step += 1
        faster = (fresh.groupBy("day", "dest").agg(F.min("arrives").alias("new")).join(reached, ["day", "dest"], "left")
                  .where("arrival is null or new < arrival")
                  .select("day", "dest", F.col("new").alias("arrival"), F.lit(step).alias("n_flights")).checkpoint())
        if faster.isEmpty():
            break
        reached = reached.join(faster, ["day", "dest"], "left_anti").unionByName(faster).checkpoint()
        changed = faster.select("day", F.col("dest").alias("origin"), "arrival").hint("shuffle_hash")
        fresh = legs.join(changed, ["day", "origin"]).where("leaves >= arrival")
    legs.unpersist()
    return reached.select("day", "dest", F.timestamp_add("SECOND", F.col("arrival"), begin).alias("arrival_utc"), "n_flights")


def air_time_misfits(flagged: DataFrame, limit: int = 10) -> DataFrame:
    """Flights whose air time is more than ``limit`` minutes off a line fitted to distance and air time of all flights.

    ``flagged`` are raw flights with their quality flags; only those with both
    values in range count. ``code`` is TL for too long and TS for too short.
    """
    usable = flagged.where("qa_air_time is null and qa_distance is null").select(
        "year", "month", "day", "carrier", "tailnum", "flight", "origin", "dest",
        to_int("air_time").alias("air_time"), to_int("distance").alias("distance"))
    line = robust_line(usable.select("distance", "air_time"), limit)
    at, slope = line or (0.0, 0.0)
    fitted = usable.withColumn("expected_air_time", F.lit(at) + slope * F.col("distance"))
    off = F.col("air_time") - F.col("expected_air_time")
    return fitted.withColumn("code", F.when(off > limit, "TL").when(off < -limit, "TS")).where(
        F.col("code").isNotNull() & F.lit(line is not None))
