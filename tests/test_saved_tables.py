"""Saved tables lie where the next session looks for them, and reports can start from them."""

from __future__ import annotations

import time
from types import SimpleNamespace

import pytest
from vigil.plans.aviation import jobs as aviation
from vigil.sources import stage


def session(master="local[2]", configured=None, checkpoint=None):
    conf = {"spark.checkpoint.dir": configured, "spark.sql.warehouse.dir": "/warehouse"}
    return SimpleNamespace(conf=SimpleNamespace(get=lambda k, d=None: conf.get(k) or d),
                           sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: checkpoint))


def test_two_sessions_agree_on_the_folder():
    assert stage.stage_path(session(configured="hdfs:///shared", checkpoint="hdfs:///shared/1f"), "t") == "hdfs:///shared/vigil/t"
    first, second = (session(checkpoint=f"hdfs:///shared/{i}") for i in ("1f-2a", "77-b0"))
    assert stage.stage_path(first, "t") == stage.stage_path(second, "t") == "hdfs:///shared/vigil/t"
    with pytest.raises(stage.StageDirMissing):
        stage.stage_root(session(master="spark://host:7077"))


def test_rerun_replaces_the_table(spark, sf0001):
    n = aviation.airport_cleaning(spark, sf0001).count()
    aviation.airport_cleaning(spark, sf0001)
    path = aviation.dataset_stage(spark, sf0001, "airports_clean")
    assert spark.newSession().read.parquet(path).count() == n


def test_a_saved_table_is_used_until_the_raw_tables_change(spark, sf0001, tmp_path):
    for table in ("airports", "planes", "flights"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(str(tmp_path / f"{table}.parquet"))
    folder = str(tmp_path)
    star = aviation.flight_star(spark, folder)
    star.limit(5).coalesce(1).checkpoint().write.mode("overwrite").parquet(aviation.dataset_stage(spark, folder, "flight_star"))

    def flights() -> int:
        return aviation.flight_delay_by_carrier_month(spark, folder).agg({"n_flights": "sum"}).first()[0]

    assert flights() == 5
    time.sleep(1.1)
    spark.read.parquet(f"{sf0001}/planes.parquet").write.mode("overwrite").parquet(str(tmp_path / "planes.parquet"))
    assert flights() > 5
