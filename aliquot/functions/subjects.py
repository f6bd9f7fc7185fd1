"""Wildcard matching for dot-separated message bus subjects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    element_at,
    split,
    zip_with,
)


def matches_subject_filter(subject: Column, subject_filter: Column) -> Column:
    """Match a subject against a filter: ``*`` matches one token, a trailing ``>`` one or more."""
    subject_tokens = split(subject, r"\.")
    filter_tokens = split(subject_filter, r"\.")
    has_tail_wildcard = element_at(filter_tokens, -1) == ">"
    length_diff = array_size(subject_tokens) - array_size(filter_tokens)
    prefix_length = array_size(filter_tokens) - has_tail_wildcard.cast("int")
    matches = zip_with(
        F.slice(filter_tokens, 1, prefix_length),
        F.slice(subject_tokens, 1, prefix_length),
        lambda pattern, token: (pattern == "*") | pattern.eqNullSafe(token),
    )
    return (
        (length_diff == 0) | (has_tail_wildcard & (length_diff > 0))
    ) & ~array_contains(matches, False)
