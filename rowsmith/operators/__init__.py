"""Reusable table operators built from Spark's DataFrame API."""
from rowsmith.operators.dedup import first_row_per_key
from rowsmith.operators.joins import broadcast_if_small, hot_keys, is_small, skew_join
from rowsmith.operators.lines import split_lines, strip_file_headers
from rowsmith.operators.words import tokenize
from rowsmith.operators.counters import observed_counts
from rowsmith.operators.layout import spread, merge_to_one
from rowsmith.operators.ranks import with_smaller_count
from rowsmith.operators.timeline import with_nearest

__all__ = [
    "first_row_per_key",
    "broadcast_if_small",
    "skew_join",
    "hot_keys",
    "is_small",
    "split_lines",
    "strip_file_headers",
    "tokenize",
    "observed_counts",
    "spread",
    "merge_to_one",
    "with_smaller_count",
    "with_nearest",
]
