"""Column expressions shared by the readers, windows, labels and models."""

from lapse.functions.columns import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    ISO_DATE_PATTERN,
    MISSING_MEASURE_TOKENS,
    counter_value,
    day_range,
    decode_map,
    is_integer_text,
    l2_distance,
    merge_maps,
    metric_map,
    metric_subset,
    metric_value,
    null_to_zero,
    parse_iso_date,
    quantize,
    series_slice,
    sigmoid,
    squared_distance,
    squared_norm,
    tenure_days,
)

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "ISO_DATE_PATTERN",
    "MISSING_MEASURE_TOKENS",
    "counter_value",
    "day_range",
    "decode_map",
    "is_integer_text",
    "l2_distance",
    "merge_maps",
    "metric_map",
    "metric_subset",
    "metric_value",
    "null_to_zero",
    "parse_iso_date",
    "quantize",
    "series_slice",
    "sigmoid",
    "squared_distance",
    "squared_norm",
    "tenure_days",
]
