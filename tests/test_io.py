"""Round trips through fresh temporary folders."""

# Every row below is made up for these tests; the malformed values are deliberate.

from __future__ import annotations

import os

from pyspark.sql import functions as F

from vigil.sources import (load_raw, read_csv_raw, read_csv_typed, read_parquet, read_whole_files,
                           save_and_reload, sql_over_views, write_parquet)
from vigil.sources.files import MIN_SCAN_TASKS, RAW_FORMAT_CONF
from vigil.sources.schemas import AIRPORTS, CENSUS


def test_parquet_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "k int, v string")
    write_parquet(df, str(tmp_path / "t"))
    write_parquet(df.limit(1), str(tmp_path / "t"))  # replaces the previous version
    assert read_parquet(spark, str(tmp_path / "t")).count() == 1
    back = save_and_reload(spark, df, str(tmp_path / "u"))
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_tables_are_written_by_several_tasks_for_each_slot(spark, tmp_path):
    slots = spark.sparkContext.defaultParallelism
    spark.range(100 * slots).repartition(5 * slots).write.parquet(str(tmp_path / "raw"))
    saved = save_and_reload(spark, spark.read.parquet(str(tmp_path / "raw")), str(tmp_path / "saved"))
    assert len(saved.inputFiles()) >= 2 * slots
    assert saved.count() == saved.distinct().count() == 100 * slots
    assert spark.conf.get(MIN_SCAN_TASKS, None) is None  # as it was before


def test_csv_readers(spark, tmp_path):
    path = tmp_path / "airports.csv"
    path.write_text("faa,name,lat,lon,alt,tz,dst\nPDX,Portland,45.5,-122.6,30,-8,A\n,, NA ,,x,,\n")
    raw = read_csv_raw(spark, str(path))
    assert raw.columns == [f.name for f in AIRPORTS.fields]
    typed = read_csv_typed(spark, str(path), AIRPORTS).collect()
    assert typed[0].lat == "45.5" and typed[1].faa is None
    census = tmp_path / "census.csv"
    census.write_text("a,b,c,d,e,f,g,h,i,j,k,l,m,n,o\n"
                      "39, State-gov,77516, Bachelors,13, Never-married, Adm-clerical, Not-in-family,"
                      " White, Male,2174,0,40, United-States, <=50K\n"
                      "x, ?,1, ?,1, ?, ?, ?, ?, ?,0,0,1, ?, >50K.\n")
    rows = read_csv_typed(spark, str(census), CENSUS).collect()
    assert rows[0].age == 39 and rows[0].workclass == " State-gov" and rows[1].age is None


def test_load_raw_from_csv_folder(spark, tmp_path):
    (tmp_path / "airports.csv").write_text("faa,name,lat,lon,alt,tz,dst\nPDX,Portland,45.5,-122.6,30,-8,A\n")
    spark.conf.set(RAW_FORMAT_CONF, "csv")
    try:
        assert load_raw(spark, str(tmp_path), "airports").first().faa == "PDX"
    finally:
        spark.conf.unset(RAW_FORMAT_CONF)


def test_whole_files_and_sql_over_views(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one\ntwo\n")
    (tmp_path / "b.txt").write_text("three")
    files = read_whole_files(spark, str(tmp_path)).collect()
    assert sorted(os.path.basename(r.path) for r in files) == ["a.txt", "b.txt"]
    assert {r.content for r in files} == {"one\ntwo\n", "three"}
    t = spark.createDataFrame([(1,), (2,), (2,)], "x int")
    out = sql_over_views(spark, "SELECT x, count(*) AS n FROM t GROUP BY x", t=t)
    assert sorted(tuple(r) for r in out.collect()) == [(1, 1), (2, 2)]
    assert out.where(F.col("x") == 2).first().n == 2
