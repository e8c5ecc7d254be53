"""Account snapshots: decoding and validation of the daily snapshot table.

A snapshot row carries an account's attributes and a map of trailing counters
as text. Decoding turns the counters into integers, parses the first login
date and gives each row a reject reason instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions import metric_map, metric_subset, parse_iso_date, tenure_days

DECODED_COLUMNS = [
    "account_id", "dt", "app_id", "user_type", "metrics_int",
    "key_count", "first_login_date", "tenure", "reject_reason",
]

SNAPSHOT_OUTCOMES = ["read", "accepted", "few_keys", "bad_date"]


def decode_snapshot_metrics(snapshots: DataFrame, min_keys: int = 60,
                            keys: Sequence[str] | None = None) -> DataFrame:
    """Add ``metrics_int``, ``key_count``, ``first_login_date``, ``tenure`` and
    ``reject_reason`` to every snapshot row; repeated rows stay repeated.

    ``key_count`` counts the four id columns plus both maps' entries. A row is
    rejected as ``few_keys`` below ``min_keys``, else as ``bad_date`` when its
    first login date is not a valid ``yyyy-MM-dd`` day. With ``keys``,
    ``metrics_int`` holds only those counters (an absent one as null), which
    is much cheaper than decoding every counter of a wide map.
    """
    key_count = (F.lit(4) + F.size("attrs") + F.size("metrics")).cast("int")
    first_login = parse_iso_date(F.try_element_at("attrs", F.lit("first_login_date")))
    counters = metric_map("metrics") if keys is None else metric_subset("metrics", keys)
    return (
        snapshots
        .withColumn("metrics_int", counters)
        .withColumn("key_count", key_count)
        .withColumn("first_login_date", first_login)
        .withColumn("tenure", tenure_days("dt", "first_login_date"))
        .withColumn(
            "reject_reason",
            F.when(F.col("key_count") < min_keys, F.lit("few_keys"))
            .when(F.col("first_login_date").isNull(), F.lit("bad_date")),
        )
    )


def snapshot_audit(snapshots: DataFrame, min_keys: int = 60) -> DataFrame:
    """Rows read, accepted and rejected by reason, per snapshot day.

    One aggregation with map-side partial counts; every outcome is listed for
    every day present, with 0 where nothing matched.
    """
    decoded = decode_snapshot_metrics(snapshots.select("dt", "attrs", "metrics"), min_keys)
    reason = F.col("reject_reason")
    counts = decoded.groupBy("dt").agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(reason.isNull()).alias("accepted"),
        F.count_if(reason == "few_keys").alias("few_keys"),
        F.count_if(reason == "bad_date").alias("bad_date"),
    )
    return counts.unpivot("dt", SNAPSHOT_OUTCOMES, "outcome", "rows")


# Reference SQL (DuckDB) for the decoded snapshot rows, used to check the Spark plan.
DECODE_SNAPSHOT_METRICS_SQL = r"""
WITH d AS (
  SELECT account_id, dt, app_id, user_type,
         map_from_entries(list_transform(map_entries(metrics), lambda e: {
           'key': e.key,
           'value': CASE WHEN e.value = '\N' THEN 0::BIGINT
                         WHEN regexp_full_match(e.value, '[+-]?[0-9]+') THEN TRY_CAST(e.value AS BIGINT)
                    END})) AS metrics_int,
         (4 + cardinality(attrs) + cardinality(metrics))::INTEGER AS key_count,
         CASE WHEN regexp_full_match(attrs['first_login_date'], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(attrs['first_login_date'] AS DATE) END AS first_login_date
  FROM player_snapshots
)
SELECT account_id, dt, app_id, user_type, metrics_int, key_count, first_login_date,
       (dt - first_login_date + 1)::INTEGER AS tenure,
       CASE WHEN key_count < 60 THEN 'few_keys'
            WHEN first_login_date IS NULL THEN 'bad_date' END AS reject_reason
FROM d
"""

# Reference SQL (DuckDB): outcome counts per snapshot day.
SNAPSHOT_AUDIT_SQL = r"""
WITH d AS (
  SELECT dt,
         CASE WHEN 4 + cardinality(attrs) + cardinality(metrics) < 60 THEN 'few_keys'
              WHEN NOT coalesce(regexp_full_match(attrs['first_login_date'], '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
                   OR TRY_CAST(attrs['first_login_date'] AS DATE) IS NULL THEN 'bad_date'
         END AS reason
  FROM player_snapshots
),
c AS (
  SELECT dt, count(*)::BIGINT AS "read",
         count(*) FILTER (WHERE reason IS NULL)::BIGINT AS accepted,
         count(*) FILTER (WHERE reason = 'few_keys')::BIGINT AS few_keys,
         count(*) FILTER (WHERE reason = 'bad_date')::BIGINT AS bad_date
  FROM d GROUP BY dt
)
UNPIVOT c ON "read", accepted, few_keys, bad_date INTO NAME outcome VALUE "rows"
"""
