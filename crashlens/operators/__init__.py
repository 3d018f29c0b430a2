"""Domain-free DataFrame operators used by the crash analyses."""

from crashlens.operators.counting import count_over_join, count_where, frequency_table, row_count
from crashlens.operators.dedupe import distinct_by_key
from crashlens.operators.exclusion import with_partners, without_listed
from crashlens.operators.frequent_sets import frequent_sets
from crashlens.operators.ranking import (
    descending,
    global_rank,
    keep_top_values,
    number_rows,
    rank_slice,
    top_k,
    top_per_group,
    top_values,
)

__all__ = [
    "count_over_join",
    "count_where",
    "descending",
    "distinct_by_key",
    "frequency_table",
    "frequent_sets",
    "global_rank",
    "keep_top_values",
    "number_rows",
    "rank_slice",
    "row_count",
    "top_k",
    "top_per_group",
    "top_values",
    "with_partners",
    "without_listed",
]
