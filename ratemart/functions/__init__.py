"""Column expressions shared by the operators; all built-in, JVM-side functions."""

from ratemart.functions.columns import (
    clean_code,
    is_weekend,
    nullif_blank,
    trim_spaces,
    unicode_strip,
    unscaled,
    with_ratio_half_up,
)

__all__ = [
    "clean_code",
    "is_weekend",
    "nullif_blank",
    "trim_spaces",
    "unicode_strip",
    "unscaled",
    "with_ratio_half_up",
]
