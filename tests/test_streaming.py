"""Streaming jobs resume from their checkpoint with no loss and no repeat."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from quarry.streaming import events
from tests.conftest import assert_rows_match, rows_of


def _chunked_source(spark, small_dir: str) -> str:
    """Split the event table into several files, so the stream sees several batches."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/events"
    ev = spark.read.parquet(f"{small_dir}/lead_events.parquet")
    ev.repartition(6, "event_id").write.parquet(folder)
    return folder


def test_ingest_resumes_without_loss_or_repeat(spark, small_dir):
    source = _chunked_source(spark, small_dir)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table, ckpt = f"{base}/table", f"{base}/checkpoint"
    events.ingest_events(spark, source, table, ckpt, files_per_trigger=1, max_batches=2)
    partial = spark.read.parquet(table).count()
    out = events.ingest_events(spark, source, table, ckpt, files_per_trigger=1)
    expected = spark.read.parquet(source).dropDuplicates(["event_id"])
    assert partial <= expected.count()
    assert out.count() == out.select("event_id").distinct().count()
    assert_rows_match(rows_of(out.select(*events.EVENT_COLUMNS)),
                      rows_of(expected.select(*events.EVENT_COLUMNS)))


def test_feature_upsert_matches_batch_after_restart(spark, small_dir):
    source = _chunked_source(spark, small_dir)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    leads = spark.read.parquet(f"{small_dir}/lead_train.parquet").select("lead_id", "assignment_ts")
    events.lead_feature_upserts(spark, source, leads, f"{base}/t", f"{base}/c", files_per_trigger=1,
                                max_batches=2)
    out = events.lead_feature_upserts(spark, source, leads, f"{base}/t", f"{base}/c",
                                      files_per_trigger=1)
    ev = spark.read.parquet(source).dropDuplicates(["event_id"]).join(leads, "lead_id")
    hist = F.col("event_ts") < F.col("assignment_ts")
    batch = ev.groupBy("lead_id").agg(F.count_if(hist).alias("h"), F.count_if(~hist).alias("f"))
    got = {r["lead_id"]: (r["n_history"], r["n_future"]) for r in out.collect()}
    for r in batch.collect():
        assert got[r["lead_id"]] == (r["h"], r["f"])
    assert out.count() == leads.count()
