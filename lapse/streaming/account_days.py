"""Deduplicated account days maintained from a stream of daily deliveries.

Rows of the daily table arrive as files in a landing folder, in load-time
slices, including late and repeated deliveries. A streaming aggregation keeps
the winning row per ``(account_id, dt)`` in checkpointed state (latest
``loaded_at``, then the same value tie-breaks as the batch deduplication);
nothing is dropped for lateness, so there is no watermark and the state
holds every key; it lives in the RocksDB state store (on executor disk,
with changes checkpointed), not in executor memory. Each micro-batch
emits the keys it changed (update mode), and ``foreachBatch`` upserts them
into a stored change table partitioned by batch id: a replayed batch
rewrites exactly its own partition, so a restart from the checkpoint neither
loses nor double-counts rows. Reading the table takes the newest version of
every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DAY_SCHEMA = (
    "account_id string, dt date, user_type string, app_id string, device_id string, mac string, "
    "attrs map<string,string>, role_level bigint, login_cnt bigint, online_dur bigint, "
    "recharge_cnt bigint, recharge bigint, loaded_at timestamp_ntz"
)
VALUE_COLUMNS = ["app_id", "device_id", "mac", "attrs", "role_level", "login_cnt", "online_dur",
                 "recharge_cnt", "recharge", "loaded_at"]
ORDER_COLUMNS = ["loaded_at", "login_cnt", "online_dur", "recharge_cnt", "recharge", "role_level",
                 "device_id", "mac"]


def latest_per_key(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: the winning delivery of each account and day."""
    order = F.struct(*ORDER_COLUMNS)
    return (
        stream.filter(F.col("user_type") == F.lit("account"))
        .groupBy("account_id", "dt")
        .agg(F.max_by(F.struct(*VALUE_COLUMNS), order).alias("r"))
        .select("account_id", "dt", *[F.col(f"r.{c}").alias(c) for c in VALUE_COLUMNS])
    )


def upsert_batch(target: str):
    """``foreachBatch`` writer: store the changed keys of one micro-batch
    under its batch id, replacing that batch's partition if it is replayed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{target}/changes"))
    return write


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_account_days_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                            files_per_batch: int = 1, state_provider: str | None = ROCKSDB_PROVIDER) -> None:
    """Process every delivery file available in ``landing`` and stop; a later
    call resumes from ``checkpoint`` with the files that arrived since.

    ``state_provider`` sets the session's state store for queries started
    from now on (``None`` keeps the session's setting); a restarted query
    keeps the store its checkpoint was made with."""
    if state_provider:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", state_provider)
        if state_provider == ROCKSDB_PROVIDER:
            # Each commit uploads the batch's changes, not a full snapshot.
            spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    stream = (
        spark.readStream.schema(DAY_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    query = (
        latest_per_key(stream).writeStream.outputMode("update")
        .foreachBatch(upsert_batch(target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_account_days_table(spark: SparkSession, target: str) -> DataFrame:
    """The maintained table: the newest stored version of every key."""
    changes = spark.read.schema(
        DAY_SCHEMA.replace("user_type string, ", "") + ", batch_id bigint").parquet(f"{target}/changes")
    latest = changes.groupBy("account_id", "dt").agg(
        F.max_by(F.struct(*VALUE_COLUMNS), "batch_id").alias("r"))
    return latest.select("account_id", "dt", *[F.col(f"r.{c}").alias(c) for c in VALUE_COLUMNS])
