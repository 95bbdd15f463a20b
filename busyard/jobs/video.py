"""Video-system jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from busyard.operators import event_places, footage
from busyard.sources.tables import Tables


def requested_footage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each requested camera's footage is saved, and how much is still missing."""
    t = Tables(spark, tables_dir)
    return footage.requested_footage_gaps(t.clip_requests, t.video_clips)


def video_event_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip, line and last stop of the bus at each on-board video event."""
    t = Tables(spark, tables_dir)
    return event_places.video_event_places(t.video_event_log, t.trips, t.stop_visits, t.network_names)
