"""Scalar column expressions.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens the warehouse text export writes for a missing measure; all read as 0.
MISSING_MEASURE_TOKENS = ["\\N", "\\n", "", " "]

# An optionally signed decimal integer, nothing else (no spaces, no exponent).
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# An optionally signed finite decimal number.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Exactly ``yyyy-MM-dd``, ten characters.
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# The warehouse marks a null value with this token.
NULL_TOKEN = "\\N"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an optionally signed decimal integer."""
    return _col(c).rlike(INTEGER_PATTERN)


def null_to_zero(c: Column | str, tokens: Sequence[str] = MISSING_MEASURE_TOKENS) -> Column:
    """Text measure to ``bigint``: a missing-value token is 0, an integer its
    value, anything else (or an integer beyond 64 bits) null."""
    c = _col(c)
    return (
        F.when(c.isin(list(tokens)), F.lit(0).cast("bigint"))
        .when(is_integer_text(c), c.try_cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def parse_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text of exactly ten characters to a date; null when the
    text has another shape or names no calendar day."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def tenure_days(dt: Column | str, first_login: Column | str) -> Column:
    """Days since first login counting both ends: ``dt - first_login + 1``,
    signed, null when either side is null."""
    return (F.datediff(_col(dt), _col(first_login)) + 1).cast("int")


def decode_map(text: Column | str, entry_sep: str = "\x02", kv_sep: str = "\x03",
               missing_value: str = NULL_TOKEN) -> Column:
    """Delimited text to ``map<string,string>``.

    Entries are split by ``entry_sep`` and a key from its value by the first
    ``kv_sep``; a key without a value, whether ``kv_sep`` follows it or not, maps
    to ``missing_value``. When a key repeats, its last entry wins.
    """
    def entry(pair: Column) -> Column:
        value = F.get(pair, F.lit(1))
        return F.struct(F.get(pair, F.lit(0)).alias("key"),
                        F.when(value != "", value).otherwise(F.lit(missing_value)).alias("value"))

    def to_map(entries: Column) -> Column:
        keys = F.transform(entries, lambda e: e["key"])
        last_of_each = F.filter(entries, lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"]))
        return F.map_from_entries(
            F.when(F.size(F.array_distinct(keys)) == F.size(entries), entries).otherwise(last_of_each))

    entries = F.transform(F.split(_col(text), entry_sep, -1), lambda e: entry(F.split(e, kv_sep, 2)))
    # As the element of an array the entries are parsed once, however often they are read.
    return F.get(F.transform(F.array(entries), to_map), F.lit(0))


def counter_value(v: Column) -> Column:
    """One counter's text to an integer: the null token is 0, an integer its
    value, anything else null."""
    return (
        F.when(v == F.lit(NULL_TOKEN), F.lit(0).cast("bigint"))
        .when(is_integer_text(v), v.try_cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def metric_map(c: Column | str) -> Column:
    """Counter map from text to integers, every entry as ``counter_value``."""
    return F.transform_values(_col(c), lambda _k, v: counter_value(v))


def metric_subset(c: Column | str, keys: Sequence[str]) -> Column:
    """Only the named counters of a text map, as integers (``counter_value``);
    an absent key maps to null. Each key is a plain lookup, so the whole
    expression compiles with its stage instead of calling a lambda per entry."""
    m = _col(c)
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k in keys]),
        F.array(*[counter_value(F.try_element_at(m, F.lit(k))) for k in keys]),
    )


def merge_maps(a: Column | str, b: Column | str) -> Column:
    """The entries of both maps; a key present in both takes ``b``'s value
    (even a null one). A null map counts as empty."""
    a, b = _col(a), _col(b)
    merged = F.map_concat(F.map_filter(a, lambda k, _: ~F.map_contains_key(b, k)), b)
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(merged)


def metric_value(metrics_int: Column | str, key: str) -> Column:
    """One integer counter, 0 when the key is absent or its value is null."""
    return F.coalesce(F.try_element_at(_col(metrics_int), F.lit(key)), F.lit(0).cast("bigint"))


def quantize(c: Column | str, step: int) -> Column:
    """Integer division by ``step``, truncating towards zero (``-7 div 2`` is ``-3``)."""
    return F.call_function("div", _col(c).cast("bigint"), F.lit(step).cast("bigint"))


def series_slice(vec: Column | str, offset: int, length: int) -> Column:
    """``length`` slots of an array starting at 0-based ``offset``."""
    return F.slice(_col(vec), offset + 1, length)


def squared_norm(vec: Column | str) -> Column:
    """``a . a`` of a numeric array."""
    return F.aggregate(_col(vec), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """Squared Euclidean distance between two arrays of equal length."""
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double"))),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def l2_distance(a: Column | str, b: Column | str) -> Column:
    """Euclidean distance between two arrays of equal length."""
    return F.sqrt(squared_distance(a, b))


def sigmoid(z: Column) -> Column:
    """The logistic function."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def day_range(start: str | _dt.date, end: str | _dt.date) -> list[_dt.date]:
    """Inclusive list of calendar days, for bounded driver-side parameters."""
    s = _as_date(start)
    e = _as_date(end)
    return [s + _dt.timedelta(days=i) for i in range((e - s).days + 1)]


def _as_date(d: str | _dt.date) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(d)
