"""Physical-plan properties: built-in expressions only, pushed-down scans, no Cartesian products."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import functions as F

from vigil.operators.joins import is_small
from vigil.plans.aviation import jobs as aviation
from vigil.plans.retail import jobs as retail


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_prunes_columns_to_the_scan(spark, sf0001):
    plan = aviation.mean_distance(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "flights.parquet" in line]
    assert scans
    for line in scans:
        schema = line[line.index("ReadSchema"):]
        assert "carrier" not in schema and "dep_time" not in schema


def test_longest_routes_pushes_origin_filter(spark, sf0001):
    plan = _plan(aviation.longest_routes_from(spark, sf0001))
    assert "PushedFilters: [IsNotNull(origin), EqualTo(origin,PDX)]" in plan


def test_no_cartesian_products(spark, sf0001):
    for df in (aviation.star_of(spark, sf0001), aviation.matrix_of(spark, sf0001),
               aviation.mean_delay_by_regions(spark, sf0001), retail.best_seller_per_month(spark, sf0001)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_dimensions_are_broadcast_after_size_check(spark, sf0001):
    plan = _plan(aviation.star_of(spark, sf0001))
    assert plan.count("BroadcastHashJoin") >= 3


def test_reports_do_not_shuffle_flights_for_route_means(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        season = _plan(aviation.flights_by_season(spark, sf0001))
        assert season.count("flights.parquet") == 1 and "air_time" not in season
        for report in (aviation.mean_air_time_by_route, aviation.mean_engines_by_haul, aviation.mean_delay_by_regions):
            assert "SortMergeJoin" not in _plan(report(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def jobs_started(spark, build) -> int:
    """Spark jobs that run while ``build`` makes a plan."""
    group = uuid4().hex
    spark.sparkContext.setJobGroup(group, group)
    try:
        build()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_reports_run_few_jobs_before_their_own(spark, sf0001):
    assert jobs_started(spark, lambda: aviation.flights_by_season(spark, sf0001)) <= 3
    assert jobs_started(spark, lambda: aviation.mean_seats_by_route(spark, sf0001)) <= 3
    assert jobs_started(spark, lambda: aviation.mean_air_time(spark, sf0001)) <= 6  # route means are computed before


def test_size_check_counts_bytes_and_rows(spark):
    df = spark.range(100).select("id", F.lit("x" * 3500).alias("text"))
    assert is_small(df, 400) and not is_small(df, 399) and is_small(df.select("id"), 100) and not is_small(df.select("id"), 99)
    assert is_small(df.where("false"), 0)
