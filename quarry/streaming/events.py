"""Streaming jobs over lead events: exactly-once ingest, daily activity, feature upserts.

Sources are file streams of Parquet files with a declared schema.  Re-sent
copies are dropped by ``event_id`` in the state store; no watermark is set,
because an event that arrives days late must still count.  The state is
keyed by event id, so it grows with the number of distinct events and is
spread over the shuffle partitions (RocksDB keeps it on disk).

Keyed results are kept as an *upsert log*: every micro-batch writes the
current values of the keys it changed into its own ``batch=<id>`` folder with
overwrite, so replaying a batch after a failure rewrites the same folder.
Reading the table merges the log, keeping each key's row from the latest
batch.  Progress and state live in the checkpoint, so a stopped job resumes
with no loss and no repeat.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

EVENT_SCHEMA = ("event_id BIGINT, lead_id STRING, event_ts TIMESTAMP_NTZ, event_type STRING, "
                "item_price_log DOUBLE, src_slot DOUBLE, ctx_seq STRING")
EVENT_COLUMNS = ["event_id", "lead_id", "event_ts", "event_type", "item_price_log", "src_slot", "ctx_seq"]


def event_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None,
                 pattern: str = "*.parquet") -> DataFrame:
    """Lead events as a stream of the Parquet files in folder ``source`` matching ``pattern``."""
    reader = spark.readStream.schema(EVENT_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _run(query_builder, checkpoint: str, available_now: bool = True, max_batches: int | None = None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if max_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and len(query.recentProgress) < max_batches:
            query.awaitTermination(0.5)
        query.stop()
    if query.exception():
        raise query.exception()
    return query


def ingest_events(spark: SparkSession, source: str, table: str, checkpoint: str,
                  files_per_trigger: int | None = None, max_batches: int | None = None,
                  pattern: str = "*.parquet") -> DataFrame:
    """Append each distinct event once to a Parquet table; returns the table.

    The file sink commits each batch through its metadata log, so together
    with the checkpointed dedup state a restart neither loses nor repeats rows.
    """
    stream = event_stream(spark, source, files_per_trigger, pattern).dropDuplicates(["event_id"])
    _run(stream.writeStream.format("parquet").option("path", table).outputMode("append"),
         checkpoint, max_batches=max_batches)
    return spark.read.schema(EVENT_SCHEMA).parquet(table)


def _upsert_writer(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{table}/batch={batch_id}")
    return write


def read_upserts(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The current rows of an upsert log: per key, the row of the latest batch."""
    log = spark.read.parquet(table)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    latest = log.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return latest.drop("_rank", "_batch", "batch")


def daily_activity(spark: SparkSession, source: str, table: str, checkpoint: str,
                   files_per_trigger: int | None = None, max_batches: int | None = None,
                   pattern: str = "*.parquet") -> DataFrame:
    """Per lead and event day: events, distinct actions, first and last time.

    The distinct actions of a lead-day are kept as a set in the aggregation
    state; its size is bounded by the number of event types.
    """
    stream = event_stream(spark, source, files_per_trigger, pattern).dropDuplicates(["event_id"])
    daily = stream.groupBy("lead_id", F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"), F.collect_set("event_type").alias("_types"),
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
    daily = daily.select("lead_id", "day", "n_events", F.size("_types").cast("long").alias("n_types"),
                         "first_ts", "last_ts")
    _run(daily.writeStream.outputMode("update").foreachBatch(_upsert_writer(table)), checkpoint,
         max_batches=max_batches)
    return read_upserts(spark, table, ["lead_id", "day"])


def lead_feature_upserts(spark: SparkSession, source: str, leads: DataFrame, table: str,
                         checkpoint: str, files_per_trigger: int | None = None,
                         max_batches: int | None = None, pattern: str = "*.parquet") -> DataFrame:
    """Per-lead history features kept current as events stream in.

    ``leads`` is a static table ``(lead_id, assignment_ts)``; the stream-static
    join classifies each event as history (strictly before the cutoff) or
    future.  Leads without events are filled in when the table is read.
    """
    stream = event_stream(spark, source, files_per_trigger, pattern).dropDuplicates(["event_id"])
    tagged = stream.join(leads, "lead_id", "inner").withColumn(
        "_hist", F.col("event_ts") < F.col("assignment_ts"))
    feats = tagged.groupBy("lead_id").agg(
        F.count_if(F.col("_hist")).alias("n_history"),
        F.max(F.when(F.col("_hist"), F.col("event_ts"))).alias("last_event_ts"),
        F.count_if(F.col("_hist") & (F.col("event_type") == "call_click")).alias("n_call_click"),
        F.count_if(F.col("_hist") & (F.col("event_type") == "chat_open")).alias("n_chat_open"),
        F.count_if(~F.col("_hist")).alias("n_future"))
    _run(feats.writeStream.outputMode("update").foreachBatch(_upsert_writer(table)), checkpoint,
         max_batches=max_batches)
    current = read_upserts(spark, table, ["lead_id"])
    out = leads.select("lead_id").join(current, "lead_id", "left")
    return out.select("lead_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                   ("n_history",)], "last_event_ts",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("n_call_click", "n_chat_open", "n_future")])
