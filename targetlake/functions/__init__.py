"""Column expressions shared by the operators."""

from targetlake.functions.columns import (
    code_prefix,
    code_text,
    iso_text,
    nan_to_null,
    nulls_as_nan_free,
    own_period_value,
    recode,
)

__all__ = [
    "code_prefix",
    "code_text",
    "iso_text",
    "nan_to_null",
    "nulls_as_nan_free",
    "own_period_value",
    "recode",
]
