"""Reports over the text exports: daily lines and labelled sample lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.session import fresh_path, stored
from lapse.sources import text_exports as tx

INGESTED_SCHEMA = (
    "file_name string, app_id string, account_id string, device_id string, mac string, "
    "attrs map<string,string>, role_level bigint, login_cnt bigint, online_dur bigint, "
    "recharge_cnt bigint, recharge bigint, first_login_date date, tenure int, "
    "reject_reason string, dt date"
)
INGESTED_COLUMNS = [
    "dt", "file_name", "app_id", "account_id", "device_id", "mac", "attrs", "role_level",
    "login_cnt", "online_dur", "recharge_cnt", "recharge", "first_login_date", "tenure",
    "reject_reason",
]


def day_lines(spark: SparkSession, root: str) -> DataFrame:
    return tx.read_day_lines(spark, f"{root}/day_lines.parquet")


def sample_lines(spark: SparkSession, root: str) -> DataFrame:
    return tx.read_sample_lines(spark, f"{root}/sample_lines.parquet")


def write_ingested(decoded: DataFrame, target: str) -> None:
    """Accepted rows as a table partitioned by ``dt`` under ``target/accepted``;
    rejected lines, with their reason, under ``target/quarantine``."""
    decoded = stored(decoded, "decoded-lines")
    # Rebalanced by day, so each day is written as a few well-sized files.
    (decoded.filter(F.col("reject_reason").isNull()).hint("rebalance", "dt")
     .write.mode("overwrite").partitionBy("dt").parquet(f"{target}/accepted"))
    (decoded.filter(F.col("reject_reason").isNotNull())
     .write.mode("overwrite").parquet(f"{target}/quarantine"))


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    accepted = spark.read.schema(INGESTED_SCHEMA).parquet(f"{target}/accepted")
    rejected = spark.read.schema(INGESTED_SCHEMA).parquet(f"{target}/quarantine")
    return accepted.select(*INGESTED_COLUMNS).unionByName(rejected.select(*INGESTED_COLUMNS))


def ingest_day_lines(spark: SparkSession, root: str) -> DataFrame:
    """Decode the daily text export, store accepted rows by day and quarantine
    the rest; returns both read back from storage."""
    target = fresh_path(spark, "ingested-days")
    write_ingested(tx.ingest_day_lines(day_lines(spark, root)), target)
    return read_ingested(spark, target)


def day_lines_audit(spark: SparkSession, root: str, start: str = "2016-02-01",
                    end: str = "2016-05-16") -> DataFrame:
    """Lines read, accepted and rejected by reason, per day."""
    return tx.day_lines_audit(day_lines(spark, root), start, end)


def read_labeled_samples(spark: SparkSession, root: str) -> DataFrame:
    """Labelled sample lines parsed into features and label, bad lines flagged."""
    return tx.read_labeled_samples(sample_lines(spark, root))


def sample_lines_audit(spark: SparkSession, root: str) -> DataFrame:
    """Lines read, accepted and rejected by reason, per sample batch."""
    return tx.sample_lines_audit(sample_lines(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_DAY_PARSED = r"""
WITH src AS (
  SELECT dt, file_name, string_split(line, chr(1)) AS f FROM day_lines
  WHERE NOT (starts_with(file_name, '.') OR starts_with(file_name, '_') OR ends_with(file_name, 'crc'))
),
ent AS (
  SELECT *, CASE WHEN len(f) >= 5 THEN list_transform(string_split(f[5], chr(2)), lambda e: {
              'key': split_part(e, chr(3), 1),
              'value': CASE WHEN strpos(e, chr(3)) BETWEEN 1 AND length(e) - 1 THEN substr(e, strpos(e, chr(3)) + 1) ELSE '\N' END})
            END AS es
  FROM src
),
dec AS (
  SELECT dt, file_name, f[1] AS app_id, f[2] AS account_id, f[3] AS device_id, f[4] AS mac,
         CASE WHEN es IS NOT NULL THEN map_from_entries(list_filter(es, lambda e, i:
              NOT list_contains(list_transform(es[i + 1:], lambda x: x.key), e.key))) END AS attrs,
         len(f) AS n, f[6] AS m1, f[7] AS m2, f[8] AS m3, f[9] AS m4, f[10] AS m5
  FROM ent
),
chk AS (
  SELECT *,
    CASE WHEN regexp_full_match(attrs['first_login_date'], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(attrs['first_login_date'] AS DATE) END AS first_login_date
  FROM dec
),
rsn AS (
  SELECT *,
    CASE WHEN n < 10 THEN 'short'
         WHEN NOT (m1 IN ('\N', '\n', '', ' ') OR TRY_CAST(m1 AS BIGINT) IS NOT NULL AND regexp_full_match(m1, '[+-]?[0-9]+'))
           OR NOT (m2 IN ('\N', '\n', '', ' ') OR TRY_CAST(m2 AS BIGINT) IS NOT NULL AND regexp_full_match(m2, '[+-]?[0-9]+'))
           OR NOT (m3 IN ('\N', '\n', '', ' ') OR TRY_CAST(m3 AS BIGINT) IS NOT NULL AND regexp_full_match(m3, '[+-]?[0-9]+'))
           OR NOT (m4 IN ('\N', '\n', '', ' ') OR TRY_CAST(m4 AS BIGINT) IS NOT NULL AND regexp_full_match(m4, '[+-]?[0-9]+'))
           OR NOT (m5 IN ('\N', '\n', '', ' ') OR TRY_CAST(m5 AS BIGINT) IS NOT NULL AND regexp_full_match(m5, '[+-]?[0-9]+'))
           THEN 'bad_number'
         WHEN first_login_date IS NULL THEN 'bad_date' END AS reject_reason
  FROM chk
)"""


def _measure(c: str) -> str:
    return (f"CASE WHEN reject_reason IS NULL THEN "
            f"CASE WHEN {c} IN ('\\N', '\\n', '', ' ') THEN 0 ELSE TRY_CAST({c} AS BIGINT) END END::BIGINT")


# Every daily text line decoded, with its reject reason.
INGEST_DAY_LINES_SQL = _DAY_PARSED + f"""
SELECT dt, file_name, app_id, account_id, device_id, mac, attrs,
       {_measure('m1')} AS role_level, {_measure('m2')} AS login_cnt, {_measure('m3')} AS online_dur,
       {_measure('m4')} AS recharge_cnt, {_measure('m5')} AS recharge, first_login_date,
       CASE WHEN reject_reason IS NULL THEN (dt - first_login_date + 1)::INTEGER END AS tenure,
       reject_reason
FROM rsn"""

# Lines read, accepted and rejected by reason per day of the export range.
DAY_LINES_AUDIT_SQL = _DAY_PARSED + """,
cal AS (SELECT CAST(unnest(generate_series(DATE '2016-02-01', DATE '2016-05-16', INTERVAL 1 DAY)) AS DATE) AS dt),
c AS (
  SELECT cal.dt, count(r.dt)::BIGINT AS "read",
         count(r.dt) FILTER (WHERE r.reject_reason IS NULL)::BIGINT AS accepted,
         count(r.dt) FILTER (WHERE r.reject_reason = 'short')::BIGINT AS short,
         count(r.dt) FILTER (WHERE r.reject_reason = 'bad_number')::BIGINT AS bad_number,
         count(r.dt) FILTER (WHERE r.reject_reason = 'bad_date')::BIGINT AS bad_date
  FROM cal LEFT JOIN rsn r ON r.dt = cal.dt GROUP BY cal.dt
)
SELECT * FROM (UNPIVOT c ON "read", accepted, short, bad_number, bad_date INTO NAME outcome VALUE lines)
WHERE outcome = 'read' OR lines > 0"""

_SAMPLE_PARSED = r"""
WITH src AS (
  SELECT batch, file_name, string_split(regexp_replace(line, '\x01+$', ''), chr(1)) AS f
  FROM sample_lines
  WHERE batch <> '' AND NOT (starts_with(file_name, '.') OR starts_with(file_name, '_') OR ends_with(file_name, 'crc'))
),
sel AS (
  SELECT batch, file_name, f, len(f) AS n, f[-1] AS lab,
         [f[11], f[26], f[27], f[29], f[30], f[31], f[32], f[33], f[34], f[35], f[36], f[66]] AS picked
  FROM src
),
rsn AS (
  SELECT *,
    CASE WHEN n < 66 THEN 'short'
         WHEN NOT list_bool_and(list_transform(picked, lambda x:
                x = '\N' OR regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) THEN 'bad_number'
         WHEN lab NOT IN ('0', '1') THEN 'bad_label' END AS reject_reason
  FROM sel
)"""

# Parsed labelled sample lines.
READ_LABELED_SAMPLES_SQL = _SAMPLE_PARSED + """
SELECT batch, file_name,
       CASE WHEN reject_reason IS NULL THEN
         list_transform(picked, lambda x: CASE WHEN x = '\\N' THEN 0.0 ELSE CAST(x AS DOUBLE) END) END AS features,
       CASE WHEN reject_reason IS NULL THEN CAST(lab AS INTEGER) END AS label,
       reject_reason
FROM rsn"""

# Lines read, accepted and rejected by reason per batch.
SAMPLE_LINES_AUDIT_SQL = _SAMPLE_PARSED + """,
c AS (
  SELECT batch, count(*)::BIGINT AS "read",
         count(*) FILTER (WHERE reject_reason IS NULL)::BIGINT AS accepted,
         count(*) FILTER (WHERE reject_reason = 'short')::BIGINT AS short,
         count(*) FILTER (WHERE reject_reason = 'bad_number')::BIGINT AS bad_number,
         count(*) FILTER (WHERE reject_reason = 'bad_label')::BIGINT AS bad_label
  FROM rsn GROUP BY batch
)
UNPIVOT c ON "read", accepted, short, bad_number, bad_label INTO NAME outcome VALUE lines"""
