"""Aviation jobs: raw tables in a folder → flagged, cleaned and wide tables → reports.

Every job takes a session and the folder holding the raw ``airports``,
``planes`` and ``flights`` tables. Jobs that save a table write it under the
session's shared stage folder, replacing the previous version, and return the
table as written.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil import __version__
from vigil.functions.text import to_int
from vigil.operators.analytics import approx_quantiles, union_all
from vigil.operators.quality import code_counts, custom_flag, quality_matrix, top_flags
from vigil.operators.quality import flag_value_pairs as failing_values
from vigil.operators.similar_names import spelling_variants
from vigil.plans.aviation import network, reports
from vigil.plans.aviation.cleaning import (
    clean_airports,
    clean_flights,
    clean_planes,
    flight_departure_text as _departure_text,
)
from vigil.plans.aviation.master import master_records
from vigil.plans.aviation.quality import flag_airports, flag_flights, flag_planes
from vigil.plans.aviation.star import flight_star as _star
from vigil.plans.aviation.star import quality_star
from vigil.sources.files import RAW_FORMAT_CONF, even_scans, load_raw, table_path
from vigil.sources.stage import save_and_reload, stage_path


def dataset_stage(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """Stage location for outputs that this release derives from the tables in ``base_dir``."""
    norm = os.path.normpath(base_dir)
    tag = f"{os.path.basename(norm)}-{hashlib.sha1(norm.encode()).hexdigest()[:8]}"
    return stage_path(spark, __version__, tag, *parts)


# ---------------------------------------------------------------- lazy building blocks

def flagged_tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (flag_airports(load_raw(spark, base_dir, "airports")),
            flag_planes(load_raw(spark, base_dir, "planes")),
            flag_flights(load_raw(spark, base_dir, "flights", spread=True)))


# Session settings that name a saved wide table or quality matrix for the reports to start from.
SAVED_STAR, SAVED_MATRIX = "vigil.flight.star", "vigil.quality.matrix"


def star_of(spark: SparkSession, base_dir: str, air_time: bool = False) -> DataFrame:
    """The wide table: the one that ``vigil.flight.star`` names, else computed from the raw tables.

    Columns that need each route's mean air time are there only with ``air_time``.
    """
    saved = spark.conf.get(SAVED_STAR, None)
    if saved:
        return spark.read.parquet(saved)
    return _star(clean_flights(load_raw(spark, base_dir, "flights", spread=True), air_time),
                 clean_airports(load_raw(spark, base_dir, "airports")), clean_planes(load_raw(spark, base_dir, "planes")))


def matrix_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality matrix: the one that ``vigil.quality.matrix`` names, else computed from the raw tables."""
    saved = spark.conf.get(SAVED_MATRIX, None)
    if saved:
        return spark.read.parquet(saved)
    return _matrix(spark, base_dir)


def _matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    airports, planes, flights = flagged_tables(spark, base_dir)
    return quality_matrix(quality_star(flights, airports, planes))


# ---------------------------------------------------------------- quality jobs

def airport_quality_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag raw airports and save the flagged table."""
    df = flag_airports(load_raw(spark, base_dir, "airports"))
    return save_and_reload(spark, df, dataset_stage(spark, base_dir, "airports_flagged"))


def plane_quality_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag raw planes and save the flagged table."""
    df = flag_planes(load_raw(spark, base_dir, "planes"))
    return save_and_reload(spark, df, dataset_stage(spark, base_dir, "planes_flagged"))


def flight_quality_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag raw flights and save the flagged table."""
    df = flag_flights(load_raw(spark, base_dir, "flights", spread=True))
    return save_and_reload(spark, df, dataset_stage(spark, base_dir, "flights_flagged"))


def quality_code_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (table, flag, code) over the three flagged tables."""
    airports, planes, flights = flagged_tables(spark, base_dir)
    return union_all(code_counts(airports, "airports"), code_counts(planes, "planes"), code_counts(flights, "flights"))


def flag_value_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per failed single-column rule, the raw values that failed it and how often."""
    airports, planes, flights = flagged_tables(spark, base_dir)
    return union_all(failing_values(airports, "airports"), failing_values(planes, "planes"),
                     failing_values(flights, "flights"))


def aviation_quality_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per flag of the flight-airport-plane join, counts of each code family; saved."""
    return save_and_reload(spark, _matrix(spark, base_dir),
                           dataset_stage(spark, base_dir, "quality_matrix"))


def most_missing_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_flags(matrix_of(spark, base_dir), "n_m", 5)


def most_malformed_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_flags(matrix_of(spark, base_dir), "n_f", 5)


def most_out_of_range_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_flags(matrix_of(spark, base_dir), "n_i", 5)


def missing(text: str | None) -> str | None:
    """The code M for NULL or empty text."""
    return None if text else "M"


def user_quality_flag(spark: SparkSession, base_dir: str, table: str = "airports", flag: str = "qa_name",
                      columns: Sequence[str] = ("name",), rule: Callable[..., str | None] = missing) -> DataFrame:
    """A raw table with a flag from the caller's own function; see :func:`vigil.operators.quality.custom_flag`."""
    return custom_flag(load_raw(spark, base_dir, table, spread=True), flag, columns, rule)


# ---------------------------------------------------------------- cleaning jobs

def airport_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    df = clean_airports(load_raw(spark, base_dir, "airports"))
    return save_and_reload(spark, df, dataset_stage(spark, base_dir, "airports_clean"))


def plane_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    df = clean_planes(load_raw(spark, base_dir, "planes"))
    return save_and_reload(spark, df, dataset_stage(spark, base_dir, "planes_clean"))


def flight_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    df = clean_flights(load_raw(spark, base_dir, "flights", spread=True))
    return save_and_reload(spark, df, dataset_stage(spark, base_dir, "flights_clean"))


def flight_departure_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return _departure_text(load_raw(spark, base_dir, "flights", spread=True))


def flight_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and save the wide table of cleaned flights with origin, destination and plane."""
    wide = _star(clean_flights(load_raw(spark, base_dir, "flights", spread=True)),
                 clean_airports(load_raw(spark, base_dir, "airports")), clean_planes(load_raw(spark, base_dir, "planes")))
    return save_and_reload(spark, wide, dataset_stage(spark, base_dir, "flight_star"))


# ---------------------------------------------------------------- distribution jobs

def flight_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile departure delay per origin.

    Only flights whose raw delay was an integer count; the zeros that cleaning
    fills in are left out. The quantile sketch merges map-side, so the
    busiest origin is never gathered into one task.
    """
    raw = load_raw(spark, base_dir, "flights", spread=True)
    delays = raw.select("origin", to_int("dep_delay").alias("dep_delay")).where(
        F.col("dep_delay").isNotNull())
    q = approx_quantiles(delays, ["origin"], "dep_delay", [0.5, 0.9, 0.99],
                         ["p50", "p90", "p99"], accuracy=10_000)
    return q.select("origin", "n", *[F.col(c).cast("int").alias(c) for c in ("p50", "p90", "p99")])


def distinct_planes_per_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights and approximate distinct planes per carrier (HyperLogLog++, 1% error)."""
    raw = load_raw(spark, base_dir, "flights", spread=True).select("carrier", "tailnum")
    return raw.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.approx_count_distinct("tailnum", 0.01).alias("n_planes"))


# ---------------------------------------------------------------- flight reports

def airports_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.airports_per_region(star_of(spark, base_dir))


def largest_altitude_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.largest_altitude_drop(star_of(spark, base_dir))


def mean_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.mean_delay(star_of(spark, base_dir))


def mean_delay_by_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.mean_delay_by_regions(star_of(spark, base_dir))


def total_delay_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.total_delay_by_year(star_of(spark, base_dir))


def total_delay_by_year_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.total_delay_by_year_region(star_of(spark, base_dir))


def mean_air_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.mean_air_time(star_of(spark, base_dir, air_time=True))


def mean_air_time_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.mean_air_time_by_region(star_of(spark, base_dir, air_time=True))


def mean_air_time_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.mean_air_time_by_route(star_of(spark, base_dir, air_time=True))


def total_air_time_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.total_air_time_by_year(star_of(spark, base_dir, air_time=True))


def total_air_time_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.total_air_time_by_region(star_of(spark, base_dir, air_time=True))


def mean_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.mean_distance(star_of(spark, base_dir))


def mean_distance_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.mean_distance_by_region(star_of(spark, base_dir))


def mean_distance_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.mean_distance_by_route(star_of(spark, base_dir))


def total_distance_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.total_distance_by_year(star_of(spark, base_dir))


def total_distance_by_year_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.total_distance_by_year_region(star_of(spark, base_dir))


def mean_seats_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.mean_seats_by_route(star_of(spark, base_dir))


def total_seats_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.total_seats_by_year(star_of(spark, base_dir))


def busiest_destinations(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.busiest_destinations(star_of(spark, base_dir))


def destinations_by_seats(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.destinations_by_seats(star_of(spark, base_dir))


def longest_routes_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.longest_routes_from(star_of(spark, base_dir), "PDX")


def busiest_destination_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.busiest_destination_months(star_of(spark, base_dir))


def most_flown_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.most_flown_models(star_of(spark, base_dir))


def top_model_destinations(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_model_destinations(star_of(spark, base_dir))


def mean_engines_by_haul(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.mean_engines_by_haul(star_of(spark, base_dir, air_time=True))


def flights_by_season(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.flights_by_season(star_of(spark, base_dir))


def top_season_destinations(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_season_destinations(star_of(spark, base_dir))


def flights_by_delay_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.flights_by_delay_category(star_of(spark, base_dir))


def top_delay_category_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_delay_category_routes(star_of(spark, base_dir))


def flight_delay_by_carrier_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Punctuality per carrier and month, from the wide table that :func:`flight_star` saved."""
    return reports.delay_by_carrier_month(_saved(spark, base_dir, "flight_star", flight_star))


def flight_late_aircraft(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late departures with the delay that their plane brought along."""
    return network.late_aircraft(clean_flights(load_raw(spark, base_dir, "flights", spread=True), air_time=False))


def airport_nearest_alternate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each airport's flights can be diverted to first."""
    return network.nearest_alternates(clean_airports(load_raw(spark, base_dir, "airports")))


def flight_earliest_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each day, how soon every airport can be reached from Portland."""
    return network.earliest_arrivals(clean_flights(load_raw(spark, base_dir, "flights", spread=True)),
                                     clean_airports(load_raw(spark, base_dir, "airports")), "PDX")


def flight_air_time_misfits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights whose air time doesn't fit their distance."""
    return network.air_time_misfits(flag_flights(load_raw(spark, base_dir, "flights", spread=True)))


def name_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spellings of plane makers and airports that probably mean the same, as suggestions for the cleaning rules."""
    return union_all(*[
        spelling_variants(load_raw(spark, base_dir, table).select(column)).select(F.lit(column).alias("field"), "*")
        for table, column in (("planes", "manufacturer"), ("airports", "name"))])


# ---------------------------------------------------------------- keys and identity

# Flags that say whether a row can be identified, in the order in which reasons are listed.
IDENTIFYING_FLAGS = {"airports": ("qa_faa",), "planes": ("qa_tailnum",), "flights": ("qa_year_month_day", "qa_origin_dest")}


def _saved(spark: SparkSession, base_dir: str, name: str, build) -> DataFrame:
    """The saved table ``name`` of this folder; ``build`` makes it where there is none that is newer than the raw tables."""
    def written(path: str, which) -> datetime:
        return spark.read.format("binaryFile").load(path).agg(which("modificationTime")).first()[0]

    path, fmt = dataset_stage(spark, base_dir, name), spark.conf.get(RAW_FORMAT_CONF, "parquet")
    try:
        saved = written(path, F.min)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return build(spark, base_dir)
    raw = [written(table_path(base_dir, t, fmt), F.max) for t in ("airports", "planes", "flights")]
    return spark.read.parquet(path) if saved and saved > max(raw) else build(spark, base_dir)


def aviation_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split each flagged table into rows that can be identified and rows that cannot; save both, return the latter."""
    rejected = []
    for table, build in (("airports", airport_quality_flags), ("planes", plane_quality_flags),
                         ("flights", flight_quality_flags)):
        df = _saved(spark, base_dir, f"{table}_flagged", build)
        reasons = F.filter(F.array(*[F.concat(F.lit(f"{f}:"), F.col(f)) for f in IDENTIFYING_FLAGS[table]]),
                           lambda r: r.isNotNull())
        save_and_reload(spark, df.where(F.size(reasons) == 0), dataset_stage(spark, base_dir, f"{table}_accepted"))
        raw = [F.col(c) for c in df.columns if not c.startswith("qa_")]
        rejected.append(save_and_reload(
            spark, df.where(F.size(reasons) > 0).select(F.lit(table).alias("table_name"), reasons.alias("reasons"),
                                                        F.array(*raw).alias("record")),
            dataset_stage(spark, base_dir, f"{table}_rejected")))
    return union_all(*rejected)


def aviation_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys in flights that do not match exactly one airport or plane, with how often they are used and listed."""
    flights = load_raw(spark, base_dir, "flights", spread=True)
    found = []
    for column, table, key in (("origin", "airports", "faa"), ("dest", "airports", "faa"), ("tailnum", "planes", "tailnum")):
        listed = load_raw(spark, base_dir, table)
        listed = listed.groupBy(F.col(key).alias("listed_key")).agg(
            F.count("*").alias("n_matches"), F.count_distinct(F.struct(*listed.columns)).alias("n_versions"))
        used = flights.groupBy(F.col(column).alias("key_value")).agg(F.count("*").alias("n_flights"))
        matches = F.coalesce("n_matches", F.lit(0).cast("bigint"))
        found.append(used.join(listed, F.col("key_value") == F.col("listed_key"), "left").where(matches != 1).select(
            F.lit(column).alias("relation"), "key_value", "n_flights", matches.alias("n_matches"),
            F.coalesce("n_versions", F.lit(0).cast("bigint")).alias("n_versions")))
    return union_all(*found)


def aviation_master_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per airport and plane, settled from all rows with its key; the merged tables are saved for cleaning."""
    out = []
    for table, key, build in (("airports", "faa", airport_quality_flags), ("planes", "tailnum", plane_quality_flags)):
        merged = save_and_reload(spark, master_records(_saved(spark, base_dir, f"{table}_flagged", build), key),
                                 dataset_stage(spark, base_dir, f"{table}_settled"))
        save_and_reload(spark, merged.select("record.*"), dataset_stage(spark, base_dir, f"{table}_merged"))
        out.append(merged.select(F.lit(table).alias("table_name"), F.col("record")[key].alias("key_value"),
                                 F.array("record.*").alias("record"), "n_rows", "n_conflicts"))
    return union_all(*out)


# ---------------------------------------------------------------- end to end

# Flight reports that are computed at the same time.
REPORTS_TOGETHER = 4


def aviation_batch_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole aviation chain and save every output.

    Flag the raw tables, clean them, build the wide table and the quality
    matrix, then answer every flight report from the saved wide table. Each
    stage reads the files the previous stage wrote, so lineage stays short
    and a lost executor re-reads files rather than recomputing the chain.
    Returns one row per saved table: its name and row count.
    """
    out = {}
    airports_raw = load_raw(spark, base_dir, "airports")
    planes_raw = load_raw(spark, base_dir, "planes")
    flights_raw = load_raw(spark, base_dir, "flights", spread=True)
    fa = save_and_reload(spark, flag_airports(airports_raw), dataset_stage(spark, base_dir, "airports_flagged"))
    fp = save_and_reload(spark, flag_planes(planes_raw), dataset_stage(spark, base_dir, "planes_flagged"))
    ff = save_and_reload(spark, flag_flights(flights_raw), dataset_stage(spark, base_dir, "flights_flagged"))
    out.update(airports_flagged=fa, planes_flagged=fp, flights_flagged=ff)
    ca = save_and_reload(spark, clean_airports(airports_raw), dataset_stage(spark, base_dir, "airports_clean"))
    cp = save_and_reload(spark, clean_planes(planes_raw), dataset_stage(spark, base_dir, "planes_clean"))
    cf = save_and_reload(spark, clean_flights(flights_raw), dataset_stage(spark, base_dir, "flights_clean"))
    out.update(airports_clean=ca, planes_clean=cp, flights_clean=cf)
    star = save_and_reload(spark, _star(cf, ca, cp), dataset_stage(spark, base_dir, "flight_star"))
    out["flight_star"] = star
    matrix = save_and_reload(spark, quality_matrix(quality_star(ff, fa, fp)),
                             dataset_stage(spark, base_dir, "quality_matrix"))
    out["quality_matrix"] = matrix

    def save_report(name: str) -> DataFrame:
        return save_and_reload(spark, reports.FLIGHT_REPORTS[name](star), dataset_stage(spark, base_dir, "reports", name))

    # No report needs another one, so some run while the last tasks of others end.
    with even_scans(spark), ThreadPoolExecutor(REPORTS_TOGETHER) as pool:
        saved = {name: pool.submit(inheritable_thread_target(save_report), name) for name in reports.FLIGHT_REPORTS}
        out.update({f"report_{name}": job.result() for name, job in saved.items()})
    return union_all(*[df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
                       for name, df in out.items()])
