"""Reusable DataFrame operators."""

from mobiflow.operators.aggregates import count_by, grand_total, mean_of, rate_by, share_by
from mobiflow.operators.filters import (
    equals_all,
    fill_defaults,
    filter_equals,
    filter_pattern,
    filter_positive,
    filter_prefix,
    filter_present,
    project_columns,
)
from mobiflow.operators.joins import attach_total, flow_balance, peers_of, smallest_anchor
from mobiflow.operators.sets import union_inputs
from mobiflow.operators.sorting import first_n, sort_by
from mobiflow.operators.windows import rank_within, top_per_group

__all__ = [
    "count_by",
    "grand_total",
    "mean_of",
    "rate_by",
    "share_by",
    "equals_all",
    "fill_defaults",
    "filter_equals",
    "filter_pattern",
    "filter_positive",
    "filter_prefix",
    "filter_present",
    "project_columns",
    "attach_total",
    "flow_balance",
    "peers_of",
    "smallest_anchor",
    "union_inputs",
    "first_n",
    "sort_by",
    "rank_within",
    "top_per_group",
]
