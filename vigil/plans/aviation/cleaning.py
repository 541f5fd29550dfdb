"""Typing, repair, imputation and enrichment of the aviation tables.

Each table is cleaned by a chain of narrow projections, which Catalyst
collapses into one. The only wide steps are two group imputations: plane
years from the minimum of their (maker, model) or maker, and flight air time
from the mean of their route. Both aggregate with map-side combining and join
the small aggregate back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.classify import any_token, bucket, keyword_class
from vigil.functions.clock import clock_minutes, minutes_to_clock
from vigil.functions.numeric import ceil_ratio, floor_div
from vigil.functions.text import is_blank, lpad_keep, to_double, to_int
from vigil.operators.joins import attach_group_stat

# Airport kind by a word contained in the name: first class that matches wins.
AIRPORT_TYPES = (
    ("AP", ("Airport", "Tradeport", "Heliport", "Airpor", "Arpt")),
    ("AD", ("Aerodrome",)),
    ("AK", ("Airpark", "Aero Park")),
    ("AS", ("Station",)),
    ("FL", ("Field", "Fld")),
)

# Airport administration by a word contained in the name: first class that matches wins.
AIRPORT_ADMINISTRATIONS = (
    ("I", ("International", "Intl", "Intercontinental")),
    ("N", ("National", "Natl")),
    ("R", ("Regional", "Reigonal", "Rgnl", "County", "Metro")),
    ("I", ("Muni", "City")),
)

# Words of an airport name that mark military use (case-sensitive, whole words).
MILITARY_TOKENS = ("Aaf", "Afb", "AFs", "Ahp", "Angb", "Arb", "As", "Base", "Cgas", "Jrb", "LRRS",
                   "Lrrs", "Naf", "NAS", "Nas", "Ns")

# Airframe class names and their short codes.
PLANE_TYPE_CODES = (
    ("Fixed wing multi engine", "MULTI_ENG"),
    ("Fixed wing single engine", "SINGLE_ENG"),
    ("Rotorcraft", "ROTORCRAFT"),
)

# Maker names starting with the prefix take the canonical name.
MANUFACTURER_CANON = (
    ("AIRBUS", "AIRBUS"),
    ("BOMBARDIER", "BOMBARDIER"),
    ("CIRRUS", "CIRRUS"),
    ("GULFSTREAM", "GULFSTREAM"),
    ("MCDONNELL", "MCDONNELL DOUGLAS"),
    ("BARKER", "BARKER JACK"),
    ("ROBINSON", "ROBINSON HELICOPTER"),
)

# Year used for plane age, and the year that replaces the placeholder year 0.
AGE_AS_OF = 2022
PLACEHOLDER_YEAR = 1996

# Haul classes by air time in minutes.
HAUL_CLASSES = (
    ("SHORT-HAUL", 20, 179),
    ("MEDIUM-HAUL", 180, 359),
    ("LONG-HAUL", 360, None),
)

# Season boundaries as month-day-hour-minute keys MMDDhhmm; each season runs
# through its end key inclusive, and anything else is winter.
SEASONS = (
    ("SPRING", 3201533, 6211014),
    ("SUMMER", 6211014, 9230204),
    ("FALL", 9230204, 12212148),
)


# ---------------------------------------------------------------- airports

def clean_airports(airports: DataFrame) -> DataFrame:
    """Typed, repaired airports with region, type, military and administration."""
    lat, lon, tz = to_double("lat"), to_double("lon"), to_double("tz")
    alt = to_int("alt")
    typed = airports.select(
        F.col("faa"), F.col("name"), lat.alias("lat"), lon.alias("lon"),
        F.when(alt < 0, F.lit(0)).otherwise(alt).alias("alt"),
        tz.alias("tz"), F.col("dst"),
    )
    dst = F.when(F.col("tz").between(-7, -5) | (F.col("dst") == "U"), F.lit("A")).otherwise(F.col("dst"))
    lon_c, lat_c = F.col("lon"), F.col("lat")
    region = (F.when(lon_c < -124, "ALASKA")
              .when((lon_c > -50) | (lat_c < 24), "OFFSHORE")
              .when(lon_c <= -95, "MAINLAND-WEST")
              .when(lon_c > -95, "MAINLAND-EAST"))
    return typed.select(
        "faa", "name", "lat", "lon", "alt", "tz", dst.alias("dst"),
        region.alias("region"),
        keyword_class("name", AIRPORT_TYPES).alias("type"),
        any_token("name", MILITARY_TOKENS).alias("military"),
        keyword_class("name", AIRPORT_ADMINISTRATIONS).alias("administration"),
    )


# ---------------------------------------------------------------- planes

def _ceil_seats_speed(seats: Column) -> Column:
    """ceil(25 * seats / 9): the cruise speed guessed from the seat count."""
    return ceil_ratio(seats.cast("bigint") * 25, F.lit(9)).try_cast("int")


def clean_planes(planes: DataFrame) -> DataFrame:
    """Typed planes with imputed years, canonical makers, trimmed models and engine class."""
    year0 = to_int("year")
    typed = planes.select(
        "tailnum",
        F.when(year0 == 0, F.lit(PLACEHOLDER_YEAR)).otherwise(year0).alias("year"),
        "type", "manufacturer", "model",
        to_int("engines").alias("engines"), to_int("seats").alias("seats"),
        to_int("speed").alias("speed"), "engine",
    )
    # NULL year: minimum year of the same (maker, model), else of the same maker, using
    # names as read and years after the placeholder repair. NULL keys match nothing.
    with_model = attach_group_stat(typed, ["manufacturer", "model"],
                                   [F.min("year").alias("__min_model")], save=False)
    with_maker = attach_group_stat(with_model, ["manufacturer"],
                                   [F.min("year").alias("__min_maker")], save=False)
    year = F.coalesce(F.col("year"), F.col("__min_model"), F.col("__min_maker"))
    type_code = None
    for name, code in PLANE_TYPE_CODES:
        type_code = (F.when(F.col("type") == name, F.lit(code)) if type_code is None
                     else type_code.when(F.col("type") == name, F.lit(code)))
    maker = None
    for prefix, canon in MANUFACTURER_CANON:
        hit = F.col("manufacturer").startswith(prefix)
        maker = F.when(hit, F.lit(canon)) if maker is None else maker.when(hit, F.lit(canon))
    maker = maker.otherwise(F.col("manufacturer"))
    model = F.trim(F.regexp_replace(F.col("model"), r"\([^()]*\)", ""))
    speed = F.coalesce(F.col("speed"), _ceil_seats_speed(F.col("seats")))
    piece = F.get(F.split(F.col("engine"), "-"), 1)
    engine_type = (F.when(piece.isin("jet", "fan", "prop", "shaft"), F.upper(piece))
                   .when(F.col("engine").endswith("Cycle"), F.lit("CYCLE"))
                   .otherwise(F.col("engine")))
    tailchar = F.regexp_replace(F.substring(F.col("tailnum"), 2, 6), "[0-9]", "")
    out = with_maker.select(
        "tailnum", year.alias("year"), type_code.alias("type"), maker.alias("manufacturer"),
        model.alias("model"), "engines", "seats", speed.alias("speed"), "engine",
        tailchar.alias("tailchar"), engine_type.alias("engine_type"),
    )
    return out.select(
        "tailnum", "year", "type", "manufacturer", "model", "engines", "seats", "speed",
        "engine", "tailchar", F.try_subtract(F.lit(AGE_AS_OF), F.col("year")).alias("age"), "engine_type",
    )


# ---------------------------------------------------------------- flights

def flight_departure_text(flights: DataFrame) -> DataFrame:
    """Raw flights plus the scheduled departure as ``yyyy-MM-dd HH:mm:00`` text.

    Parts are trimmed and zero-padded but not checked; NULL when any part is
    NULL or empty. Text wider than its field is kept whole.
    """
    parts = [(F.trim(F.col(c)), w) for c, w in
             (("year", 4), ("month", 2), ("day", 2), ("hour", 2), ("minute", 2))]
    any_missing = None
    for t, _ in parts:
        test = t.isNull() | (t == "")
        any_missing = test if any_missing is None else (any_missing | test)
    y, mo, d, h, mi = [lpad_keep(t, w) for t, w in parts]
    text = F.concat(y, F.lit("-"), mo, F.lit("-"), d, F.lit(" "), h, F.lit(":"), mi, F.lit(":00"))
    return flights.select(*flights.columns, F.when(~any_missing, text).alias("dep_datetime_text"))


def season_of(ts: Column) -> Column:
    key = (F.month(ts) * 1000000 + F.dayofmonth(ts) * 10000 + F.hour(ts) * 100 + F.minute(ts))
    expr = None
    for i, (name, start, end) in enumerate(SEASONS):
        test = (key >= start) & (key <= end) if i == 0 else (key > start) & (key <= end)
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr.otherwise(F.lit("WINTER"))


# Columns that need the mean air time of each route.
AIR_TIME_COLUMNS = ("arr_time", "air_time", "air_time_expected", "haul_duration")


def clean_flights(flights: DataFrame, air_time: bool = True) -> DataFrame:
    """Typed, repaired and classified flights; the five schedule parts are dropped.

    Without ``air_time`` the columns in ``AIR_TIME_COLUMNS`` are left out, and
    the table is read only once.
    """
    hour = F.coalesce(to_int("hour"), F.lit(0))
    typed = flights.select(
        to_int("year").alias("year"), to_int("month").alias("month"), to_int("day").alias("day"),
        F.when(hour == 24, F.lit(0)).otherwise(hour).alias("hour"),
        F.coalesce(to_int("minute"), F.lit(0)).alias("minute"),
        "dep_time", F.coalesce(to_int("dep_delay"), F.lit(0)).alias("dep_delay"),
        "arr_time", F.coalesce(to_int("arr_delay"), F.lit(0)).alias("arr_delay"),
        "carrier", "tailnum", "flight", "origin", "dest",
        to_int("air_time").alias("air_time"), to_int("distance").alias("distance"),
    )
    dep_dt = F.try_make_timestamp_ntz(F.col("year"), F.col("month"), F.col("day"),
                                      F.col("hour"), F.col("minute"), F.lit(0))
    stamped = typed.select(
        *[c for c in typed.columns if c not in ("year", "month", "day", "hour", "minute")],
        dep_dt.alias("dep_datetime"),
    ).withColumn(
        "dep_time",
        F.when(is_blank("dep_time"), F.date_format("dep_datetime", "HHmm")).otherwise(F.col("dep_time")),
    )
    delay = F.col("dep_delay")
    category = (F.when(delay < 0, "ANTECIPATED").when(delay == 0, "INTIME")
                .when(delay < 60, "MINOR").otherwise("MAJOR")).alias("dep_delay_category")
    season = season_of(F.col("dep_datetime")).alias("dep_season")
    projected = floor_div(F.col("distance").cast("bigint") + 200, 10).cast("int")
    if not air_time:
        return stamped.select(
            "dep_time", "dep_delay", "arr_delay", "carrier", "tailnum", "flight", "origin", "dest", "distance",
            "dep_datetime", projected.alias("air_time_projected"), season, category)
    # Mean known air time per route, NULL origin or destination being a key of its own.
    routed = attach_group_stat(
        stamped, ["origin", "dest"],
        [ceil_ratio(F.sum("air_time"), F.count("air_time")).alias("air_time_expected")],
        null_safe=True)
    known_or_guessed = F.coalesce(
        F.col("air_time"),
        F.greatest(projected.cast("bigint"), F.col("air_time_expected")).cast("int"))
    filled = routed.select(
        *[c for c in stamped.columns if c != "air_time"],
        known_or_guessed.alias("air_time"), projected.alias("air_time_projected"),
        F.col("air_time_expected"),
    )
    arrival = minutes_to_clock(clock_minutes("dep_time") + F.col("air_time").cast("bigint"))
    return filled.select(
        "dep_time", "dep_delay",
        F.when(is_blank("arr_time"), arrival).otherwise(F.col("arr_time")).alias("arr_time"),
        "arr_delay", "carrier", "tailnum", "flight", "origin", "dest", "air_time", "distance",
        "dep_datetime", "air_time_projected", "air_time_expected",
        bucket("air_time", HAUL_CLASSES).alias("haul_duration"),
        season, category,
    )


__all__ = ["clean_airports", "clean_flights", "clean_planes", "flight_departure_text", "season_of"]
