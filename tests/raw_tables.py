"""The test-data folder, and DuckDB over the raw tables in one of its subfolders."""

from __future__ import annotations

import os

RAW_TABLES = ("airports", "planes", "flights", "retail", "communities", "census", "population_controls")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1; given by TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duckdb_over(base_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con
