"""Column expressions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lapse.functions import (
    decode_map,
    l2_distance,
    merge_maps,
    metric_map,
    null_to_zero,
    parse_iso_date,
    quantize,
    series_slice,
    tenure_days,
)


def test_tenure_counts_both_ends(spark):
    df = spark.createDataFrame([(dt.date(2015, 11, 1), dt.date(2015, 7, 29)),
                                (dt.date(2016, 3, 1), dt.date(2016, 3, 5)),
                                (dt.date(2016, 3, 1), None)], "d date, f date")
    got = [r[0] for r in df.select(tenure_days("d", "f")).collect()]
    assert got == [96, -3, None]


def test_parse_iso_date_is_strict(spark):
    texts = ["2016-03-01", "2016/03/01", "0000-00-00", "", None, "2016-02-30", "2016-3-01", " 2016-03-01"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_iso_date("s")).collect()]
    assert got == [dt.date(2016, 3, 1)] + [None] * 7


def test_null_to_zero_tokens(spark):
    texts = ["\\N", "\\n", "", " ", "7", "-3", "+4", "12a", " 7", "1.5", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(null_to_zero("s")).collect()]
    assert got == [0, 0, 0, 0, 7, -3, 4, None, None, None, None]


def test_decode_map_last_key_wins_and_missing_value(spark):
    text = "a\x031\x02b\x02a\x032\x02c\x03x\x03y"
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(decode_map("s")).first()[0]
    assert got == {"a": "2", "b": "\\N", "c": "x\x03y"}


def test_metric_map_integers(spark):
    df = spark.createDataFrame([({"a": "\\N", "b": "12", "c": "n/a", "d": "-1"},)], "m map<string,string>")
    got = df.select(metric_map("m")).first()[0]
    assert got == {"a": 0, "b": 12, "c": None, "d": -1}


def test_quantize_truncates_towards_zero(spark):
    df = spark.createDataFrame([(599,), (600,), (-1,), (-301,), (None,)], "v bigint")
    got = [r[0] for r in df.select(quantize("v", 300)).collect()]
    assert got == [1, 2, 0, -1, None]


def test_l2_distance(spark):
    df = spark.createDataFrame([([1.0, 3.0, 6.0], [0.0, 0.0, 0.0])], "a array<double>, b array<double>")
    assert abs(df.select(l2_distance("a", "b")).first()[0] - 46 ** 0.5) < 1e-12
    assert F is not None


def test_merge_maps_later_wins(spark):
    df = spark.createDataFrame([({"x": "1", "y": "2"}, {"y": "3", "z": None}), (None, {"a": "1"})],
                               "a map<string,string>, b map<string,string>")
    got = [r[0] for r in df.select(merge_maps("a", "b")).collect()]
    assert got == [{"x": "1", "y": "3", "z": None}, {"a": "1"}]


def test_series_slice_starts_at_an_offset(spark):
    row = spark.createDataFrame([([5, 6, 7, 8],)], "v array<bigint>").select(series_slice("v", 1, 2), series_slice("v", 3, 5)).first()
    assert tuple(row) == ([6, 7], [8])
