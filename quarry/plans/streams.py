"""Streaming jobs run to completion over a folder of tables.

Each run reads ``lead_events`` as a file stream, writes its table and keeps
its checkpoint in fresh folders under the session's checkpoint folder, and
returns the written table once the stream is drained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import scratch_path
from quarry.sources import read_table
from quarry.streaming import events


def _events(root: str) -> str:
    """The event table as a stream source, be it one file or a folder of part files.

    A file stream takes a single file only where the path is a pattern, hence the brackets.
    """
    return f"{root.rstrip('/')}/lead_events.parque[t]"


def event_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct event appended once to a restart-safe events table."""
    base = scratch_path(spark, "event_stream_ingest")
    return events.ingest_events(spark, _events(root), f"{base}/table", f"{base}/checkpoint")


def stream_daily_lead_activity(spark: SparkSession, root: str) -> DataFrame:
    """Streaming events and distinct actions per lead and event day."""
    base = scratch_path(spark, "stream_daily_lead_activity")
    return events.daily_activity(spark, _events(root), f"{base}/table", f"{base}/checkpoint")


def stream_lead_feature_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Per-lead history features merged by key as events stream in."""
    base = scratch_path(spark, "stream_lead_feature_upsert")
    leads = read_table(spark, root, "lead_train").select("lead_id", "assignment_ts").unionByName(
        read_table(spark, root, "lead_test").select("lead_id", "assignment_ts"))
    return events.lead_feature_upserts(spark, _events(root), leads, f"{base}/table", f"{base}/checkpoint")
