"""Column-level helpers, all built from Spark's own expressions."""

from trackrecord.functions.measures import (
    chi2_upper_tail,
    harmonic_diff,
    normal_two_sided_p,
    roi_pct,
    success_flag,
    zscore,
)
from trackrecord.functions.parsing import (
    all_digits,
    blank_as_empty,
    double_or_null,
    int_or_null,
    is_missing,
    is_present,
    money_value,
    normalise_role,
    strip_carriage_returns,
    whole_number,
    year_number,
)

__all__ = [
    "all_digits", "blank_as_empty", "chi2_upper_tail", "double_or_null", "harmonic_diff",
    "int_or_null", "is_missing", "is_present", "money_value", "normal_two_sided_p",
    "normalise_role", "roi_pct", "strip_carriage_returns",
    "success_flag", "whole_number", "year_number", "zscore",
]
