"""Generic DataFrame operators: columns, quality reports, joins, aggregates and rankings."""

from vigil.operators.analytics import (
    approx_quantiles,
    ceil_mean,
    correlate,
    exact_lower_median,
    pearson,
    ranking_order,
    rounded_mean,
    share_of_total,
    summary_statistics,
    top_k,
    top_per_group,
    union_all,
    unpivot_measures,
    value_counts,
)
from vigil.operators.columns import (
    prefix_columns,
    sentinel_to_null,
    trim_strings,
)
from vigil.operators.enrich import argmax_column
from vigil.operators.joins import attach_group_stat, own_stage, size_checked_broadcast
from vigil.operators.quality import (
    add_flags,
    code_counts,
    custom_flag,
    flag_families,
    flag_value_pairs,
    quality_matrix,
    top_flags,
)

__all__ = [
    "add_flags", "approx_quantiles", "argmax_column",
    "attach_group_stat", "ceil_mean", "code_counts", "correlate",
    "custom_flag", "exact_lower_median",
    "flag_families", "flag_value_pairs",
    "own_stage", "pearson", "prefix_columns", "quality_matrix",
    "ranking_order", "rounded_mean", "sentinel_to_null", "share_of_total",
    "size_checked_broadcast", "summary_statistics", "top_flags",
    "top_k", "top_per_group", "trim_strings", "union_all", "unpivot_measures",
    "value_counts",
]
