"""Scalar column expressions and the report calendar."""

from tidemark.functions.calendar import month_spine
from tidemark.functions.expressions import (
    BRANCH_PREFIX,
    MAX_NAME_LENGTH,
    RELEASE_NAME_PATTERN,
    TAG_PREFIX,
    ZERO_ID,
    day_difference,
    is_branch,
    is_release,
    is_tag,
    name_too_long,
    out_of_stored_range,
    ref_commit,
    ref_kind,
    round_to_minute,
    truncated_mean,
)

__all__ = [
    "BRANCH_PREFIX",
    "MAX_NAME_LENGTH",
    "RELEASE_NAME_PATTERN",
    "TAG_PREFIX",
    "ZERO_ID",
    "day_difference",
    "is_branch",
    "is_release",
    "is_tag",
    "month_spine",
    "name_too_long",
    "out_of_stored_range",
    "ref_commit",
    "ref_kind",
    "round_to_minute",
    "truncated_mean",
]
