"""Reusable table operators built from DataFrame joins, aggregates and windows."""

from troika.operators.relational import (
    MAX_BROADCAST_BYTES,
    extreme_items,
    first_match_join,
    group_extremes,
    is_small,
    pair_extremes,
    restrict_to,
    top_n,
    top_n_per_group,
    union_tagged,
)

__all__ = [
    "MAX_BROADCAST_BYTES",
    "extreme_items",
    "first_match_join",
    "group_extremes",
    "is_small",
    "pair_extremes",
    "restrict_to",
    "top_n",
    "top_n_per_group",
    "union_tagged",
]
