"""Scalar column functions used by the operators."""

from starlens.functions.columns import (
    case_fold,
    drop_line_feeds,
    epoch_millis,
    is_empty_json_array,
    is_json,
    is_json_array,
    is_json_object,
    json_array_elements,
    month_ceiling,
    month_start,
    seconds_between,
    strip_url_templates,
    valid_login,
    week_start,
)

__all__ = [
    "case_fold",
    "drop_line_feeds",
    "epoch_millis",
    "is_empty_json_array",
    "is_json",
    "is_json_array",
    "is_json_object",
    "json_array_elements",
    "month_ceiling",
    "month_start",
    "seconds_between",
    "strip_url_templates",
    "valid_login",
    "week_start",
]
