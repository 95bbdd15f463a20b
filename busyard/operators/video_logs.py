"""On-board video system: site status, event log, clips and clip requests as tables.

The video system exposes these as paged REST collections.  Landed as
tables (see ``busyard.sources.paged_json``), each lookup becomes a filter,
a semi-join or a top-k, and a clip request becomes a JSON body column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SITE_STATUS = T.StructType([
    T.StructField("site_id", T.LongType()), T.StructField("site_name", T.StringType()),
    T.StructField("last_connected", T.LongType()), T.StructField("online", T.BooleanType()),
])
EVENT_LOG = T.StructType([
    T.StructField("event_log_id", T.LongType()), T.StructField("site_id", T.LongType()),
    T.StructField("event_start", T.LongType()), T.StructField("event_type", T.StringType()),
])
CLIPS = T.StructType([
    T.StructField("clip_id", T.LongType()), T.StructField("event_log_id", T.LongType()),
    T.StructField("status", T.StringType()),
])
CLIP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("SiteNameList", T.ArrayType(T.StringType())),
    T.StructField("CameraList", T.ArrayType(T.BooleanType())),
    T.StructField("Duration", T.IntegerType()), T.StructField("EventLabel", T.StringType()),
    T.StructField("Notes", T.StringType()), T.StructField("NotifyUser", T.BooleanType()),
    T.StructField("ClipQuality", T.BooleanType()), T.StructField("StartTime", T.LongType()),
    T.StructField("SegmentLength", T.IntegerType()),
])

#: Sites shown on the status page, and the event-log start used by the
#: operations dashboard (epoch seconds, 2023-11-10 08:00 UTC).
STATUS_PAGE_SIZE = 250
EVENT_LOG_SINCE = 1699603200


def latest_site_status(sites: DataFrame, n: int = STATUS_PAGE_SIZE) -> DataFrame:
    """The ``n`` most recently connected sites (ties by site id); a per-partition top-k."""
    return sites.orderBy(F.desc("last_connected"), "site_id").limit(n)


def event_log_page(events: DataFrame, since: int = EVENT_LOG_SINCE, offset: int = 0, n: int = 100) -> DataFrame:
    """One page of event-log entries starting at or after ``since``, newest first."""
    return (
        events.where(F.col("event_start") >= since)
        .orderBy(F.desc("event_start"), F.desc("event_log_id"))
        .offset(offset)
        .limit(n)
    )


def clips_for_events(clips: DataFrame, events: DataFrame) -> DataFrame:
    """All clips attached to the listed event-log entries, newest clip first."""
    listed = clips.join(events.select("event_log_id"), "event_log_id", "left_semi")
    return listed.select(*clips.columns).orderBy(F.desc("clip_id"))


def clip_statuses(statuses: DataFrame, clip_ids: DataFrame) -> DataFrame:
    """Current status of each listed clip."""
    return statuses.join(clip_ids.select("clip_id"), "clip_id", "left_semi").select("clip_id", "status")


def clip_request_payloads(requests: DataFrame) -> DataFrame:
    """Compact JSON request bodies with real booleans and every requested camera."""
    body = F.to_json(
        F.struct(
            F.col("SiteNameList"),
            F.col("CameraList"),
            "Duration", "EventLabel", "Notes", "NotifyUser", "ClipQuality", "StartTime", "SegmentLength",
        )
    )
    return requests.select("request_id", body.alias("body"))
