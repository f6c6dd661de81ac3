"""Relational operators shared by the feature plans."""

from footfall.operators.core import (
    align_blocks,
    attach_blocks,
    bounded_distinct_count,
    broadcast_if_small,
    code_counts,
    count_or_null,
    exact_median_by,
    filter_cutoff,
    has_at_most,
    materialize,
    top_k_labels,
)

__all__ = [
    "align_blocks",
    "attach_blocks",
    "bounded_distinct_count",
    "broadcast_if_small",
    "code_counts",
    "count_or_null",
    "exact_median_by",
    "filter_cutoff",
    "has_at_most",
    "materialize",
    "top_k_labels",
]
