"""Scans and sinks: raw tables, stage tables, SQL over views."""

from vigil.sources.files import (
    load_raw,
    read_csv_raw,
    read_csv_typed,
    read_parquet,
    read_whole_files,
    sql_over_views,
    table_path,
    write_parquet,
)
from vigil.sources.stage import StageDirMissing, save_and_reload, shared_dir, stage_path

__all__ = [
    "StageDirMissing", "load_raw", "read_csv_raw", "read_csv_typed", "read_parquet",
    "read_whole_files", "save_and_reload", "shared_dir", "sql_over_views", "stage_path",
    "table_path", "write_parquet",
]
