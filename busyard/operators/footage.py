"""Requested camera footage against the clips that have been saved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CAMERA = ["request_id", "site_name", "camera"]
_DAY_SECONDS = 86_400


def wanted_footage(requests: DataFrame) -> DataFrame:
    """One row per request, site and camera asked for, with the span ``[start_time, until)``.

    A site named twice counts once; NULL names and flags and empty spans ask for nothing.
    """
    sites = F.explode(F.array_distinct("site_name_list")).alias("site_name")
    asked = requests.where("duration > 0").select("request_id", "camera_list", "start_time", "duration", sites).where("site_name is not null")
    cameras = asked.select("request_id", "site_name", "start_time", "duration", F.posexplode("camera_list").alias("at", "wanted"))
    return cameras.where("wanted").select(
        "request_id", "site_name", (F.col("at") + 1).alias("camera"), "start_time", (F.col("start_time") + F.col("duration")).alias("until")
    )


def _days(start: str, until: str) -> Column:
    """Days since 1970 that ``[start, until)`` touches, one row each."""
    day = lambda second: F.floor(second / _DAY_SECONDS)
    return F.explode(F.sequence(day(F.col(start)), day(F.col(until) - 1))).alias("day")


def requested_footage_gaps(requests: DataFrame, clips: DataFrame) -> DataFrame:
    """Seconds saved, missing and under way of each camera asked for, and the longest gap.

    Clips are matched per site, camera and day, so a recorder with a long
    history is spread over its days.  Starts and ends of the matched clips then
    cut the span into pieces; each is saved if a complete clip is open there.
    """
    wanted = wanted_footage(requests)
    usable = clips.where("duration > 0 and status in ('Complete', 'Pending')").select(
        F.col("site_name").alias("of_site"), F.col("camera").alias("of_camera"), F.col("start_time").alias("clip_start"),
        (F.col("start_time") + F.col("duration")).alias("clip_until"), (F.col("status") == "Complete").cast("int").alias("complete"),
    )
    same = (F.col("site_name") == F.col("of_site")) & (F.col("camera") == F.col("of_camera")) & (F.col("day") == F.col("of_day"))
    overlap = (F.col("clip_start") < F.col("until")) & (F.col("start_time") < F.col("clip_until"))
    begins = F.greatest("clip_start", "start_time")
    # A clip that meets a span on two days counts on the first of them.
    once = F.col("day") == F.floor(begins / _DAY_SECONDS)
    matched = wanted.select("*", _days("start_time", "until")).join(
        usable.select("*", _days("clip_start", "clip_until").alias("of_day")), same & overlap & once
    )
    edge = lambda at, complete, pending: F.struct(at.alias("at"), complete.alias("complete"), pending.alias("pending"))
    pending, none = 1 - F.col("complete"), F.lit(0)
    edges = matched.select(*CAMERA, F.explode(F.array(
        edge(begins, F.col("complete"), pending), edge(F.least("clip_until", "until"), -F.col("complete"), -pending)
    )).alias("edge")).unionByName(wanted.select(*CAMERA, F.explode(F.array(
        edge(F.col("start_time"), none, none), edge(F.col("until"), none, none)
    )).alias("edge")))
    steps = edges.groupBy(*CAMERA, "edge.at").agg(F.sum("edge.complete").alias("complete"), F.sum("edge.pending").alias("pending"))
    order = Window.partitionBy(*CAMERA).orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = steps.select(
        *CAMERA, "at", (F.lead("at").over(order) - F.col("at")).alias("seconds"), (F.sum("complete").over(so_far) > 0).alias("saved"),
        (F.sum("pending").over(so_far) > 0).alias("coming"),
    ).where("seconds is not null")
    # Missing pieces with no saved one between them make one gap.
    gaps = pieces.withColumn("gap", F.sum(F.col("saved").cast("int")).over(so_far)).groupBy(*CAMERA, "gap").agg(
        F.sum(F.when(F.col("saved"), F.col("seconds")).otherwise(0)).alias("covered"),
        F.sum(F.when(~F.col("saved"), F.col("seconds")).otherwise(0)).alias("missing"),
        F.sum(F.when(~F.col("saved") & F.col("coming"), F.col("seconds")).otherwise(0)).alias("pending"),
    )
    return gaps.groupBy(*CAMERA).agg(
        F.sum("covered").alias("covered"), F.sum("missing").alias("missing"), F.sum("pending").alias("pending"), F.max("missing").alias("longest_gap")
    )
