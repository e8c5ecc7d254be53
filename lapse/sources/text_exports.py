"""Readers for the warehouse's delimited text exports.

Two exports exist: the raw daily table (``day_lines``: one record per line,
fields separated by ``\\x01``, the attribute map by ``\\x02`` and ``\\x03``)
and exported labelled samples (``sample_lines``: positional counters and a
0/1 label). Both readers split lines with column expressions, never Python,
and give each bad line a ``reject_reason`` instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    MISSING_MEASURE_TOKENS,
    decode_map,
    parse_iso_date,
    tenure_days,
)
from lapse.functions.columns import NULL_TOKEN

DAY_LINES_SCHEMA = "dt date, user_type string, file_name string, line string"
SAMPLE_LINES_SCHEMA = "batch string, file_name string, line string"

DAY_FIELDS = ["app_id", "account_id", "device_id", "mac", "attrs"]
DAY_MEASURES = ["role_level", "login_cnt", "online_dur", "recharge_cnt", "recharge"]
DAY_REASONS = ["short", "bad_number", "bad_date"]

# 0-based positions of the default sample features, and the field separator.
SAMPLE_FEATURE_INDEXES = [10, 25, 26, 28, 29, 30, 31, 32, 33, 34, 35, 65]
SAMPLE_SEPARATOR = "\x01"
SAMPLE_REASONS = ["short", "bad_number", "bad_label"]


def readable_file(name: Column) -> Column:
    """Files a text reader takes: not hidden (``.x``, ``_x``), not checksums."""
    return ~(name.startswith(".") | name.startswith("_") | name.endswith("crc"))


def read_day_lines(spark: SparkSession, path: str) -> DataFrame:
    """The daily text export, with an explicit schema."""
    return spark.read.schema(DAY_LINES_SCHEMA).parquet(path)


def read_sample_lines(spark: SparkSession, path: str) -> DataFrame:
    """The exported sample lines, with an explicit schema."""
    return spark.read.schema(SAMPLE_LINES_SCHEMA).parquet(path)


def ingest_day_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Decode daily text lines into typed account-day rows.

    Ten fields are expected; an eleventh, empty field (a trailing separator)
    is ignored. A measure that is ``\\N``, ``\\n``, empty or one space is 0,
    otherwise it must be an optionally signed integer. ``reject_reason`` is
    the first of ``short``, ``bad_number``, ``bad_date`` that applies; a
    rejected row keeps the fields it has and has null measures and tenure.
    ``keep_line`` also returns the raw ``line``.
    """
    extra = ["line"] if keep_line else []
    src = lines.filter(readable_file(F.col("file_name")))
    fields = F.split("line", SAMPLE_SEPARATOR, -1)
    n = F.size("_f")

    def field(i: int) -> Column:
        return F.try_element_at("_f", F.lit(i + 1))

    def measure_ok(c: Column) -> Column:
        return c.isin(MISSING_MEASURE_TOKENS) | (c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull())

    def measure(c: Column) -> Column:
        return F.when(c.isin(MISSING_MEASURE_TOKENS), F.lit(0).cast("bigint")).otherwise(c.try_cast("bigint"))

    raw = src.select("dt", "file_name", *extra, fields.alias("_f"))
    attrs = F.when(n >= 5, decode_map(field(4)))
    typed = raw.select(
        "dt", "file_name", *extra,
        *[field(i).alias(name) for i, name in enumerate(DAY_FIELDS[:4])],
        attrs.alias("attrs"),
        *[field(5 + i).alias(f"_{m}") for i, m in enumerate(DAY_MEASURES)],
        n.alias("_n"),
    ).withColumn(
        "first_login_date", parse_iso_date(F.try_element_at("attrs", F.lit("first_login_date")))
    )
    numbers_ok = F.lit(True)
    for m in DAY_MEASURES:
        numbers_ok = numbers_ok & measure_ok(F.col(f"_{m}"))
    reason = (
        F.when(F.col("_n") < 10, F.lit("short"))
        .when(~numbers_ok, F.lit("bad_number"))
        .when(F.col("first_login_date").isNull(), F.lit("bad_date"))
    )
    typed = typed.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return typed.select(
        "dt", "file_name", *DAY_FIELDS[:4], "attrs",
        *[F.when(ok, measure(F.col(f"_{m}"))).alias(m) for m in DAY_MEASURES],
        "first_login_date",
        F.when(ok, tenure_days("dt", "first_login_date")).alias("tenure"),
        "reject_reason", *extra,
    )


def day_lines_audit(lines: DataFrame, start: str = "2016-02-01", end: str = "2016-05-16") -> DataFrame:
    """Per day of ``[start, end]``: lines read, accepted and rejected by
    reason. Zero counts are listed only for ``read``, so a missing day shows
    as a ``read`` row with 0."""
    spark = lines.sparkSession
    decoded = ingest_day_lines(
        lines.filter(F.col("dt").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    )
    reason = F.col("reject_reason")
    counts = decoded.groupBy("dt").agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(reason.isNull()).alias("accepted"),
        *[F.count_if(reason == r).alias(r) for r in DAY_REASONS],
    )
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("dt"))
    outcomes = ["read", "accepted", *DAY_REASONS]
    filled = calendar.join(counts, "dt", "left").select(
        "dt", *[F.coalesce(F.col(o), F.lit(0).cast("bigint")).alias(o) for o in outcomes])
    return (
        filled.unpivot("dt", outcomes, "outcome", "lines")
        .filter((F.col("outcome") == "read") | (F.col("lines") > 0))
    )


def read_labeled_samples(lines: DataFrame, indexes: Sequence[int] = SAMPLE_FEATURE_INDEXES,
                         sep: str = SAMPLE_SEPARATOR, keep_line: bool = False) -> DataFrame:
    """Parse labelled sample lines into ``features`` and a 0/1 ``label``.

    Lines of loose files in the export root (empty ``batch``) and of hidden or
    checksum files are not read. Trailing empty fields are dropped, the
    selected fields become doubles (``\\N`` is 0) and the last field is the
    label. ``reject_reason``: ``short`` below ``max(indexes) + 1`` fields,
    ``bad_number`` when a selected field is not a finite decimal number,
    ``bad_label`` when the label is not 0 or 1; rejected rows carry null
    features and label. ``keep_line`` also returns the raw ``line``.
    """
    src = lines.filter((F.col("batch") != "") & readable_file(F.col("file_name")))
    trimmed = F.regexp_replace("line", f"({literal_regex(sep)})+$", "")
    extra = ["line"] if keep_line else []
    parts = src.select("batch", "file_name", *extra, F.split(trimmed, literal_regex(sep), -1).alias("_f"))
    need = max(indexes) + 1
    picked = [F.try_element_at("_f", F.lit(i + 1)) for i in indexes]
    last = F.element_at("_f", -1)
    numbers_ok = F.lit(True)
    for c in picked:
        numbers_ok = numbers_ok & ((c == F.lit(NULL_TOKEN)) | c.rlike(DECIMAL_PATTERN))
    reason = (
        F.when(F.size("_f") < need, F.lit("short"))
        .when(~numbers_ok, F.lit("bad_number"))
        .when(~last.isin("0", "1"), F.lit("bad_label"))
    )
    ok = reason.isNull()
    features = F.array(*[
        F.when(c == F.lit(NULL_TOKEN), F.lit(0.0)).otherwise(c.try_cast("double")) for c in picked
    ])
    return parts.select(
        "batch", "file_name",
        F.when(ok, features).alias("features"),
        F.when(ok, last.cast("int")).alias("label"),
        reason.alias("reject_reason"),
        *extra,
    )


def sample_lines_audit(lines: DataFrame) -> DataFrame:
    """Per batch: lines read, accepted and rejected by reason, every outcome
    listed with 0 where none."""
    parsed = read_labeled_samples(lines)
    reason = F.col("reject_reason")
    counts = parsed.groupBy("batch").agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(reason.isNull()).alias("accepted"),
        *[F.count_if(reason == r).alias(r) for r in SAMPLE_REASONS],
    )
    return counts.unpivot("batch", ["read", "accepted", *SAMPLE_REASONS], "outcome", "lines")


def literal_regex(sep: str) -> str:
    """A separator as a regular expression matching it literally."""
    return "".join(f"\\x{ord(ch):02x}" if ord(ch) < 0x20 else ("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch)
                   for ch in sep)
