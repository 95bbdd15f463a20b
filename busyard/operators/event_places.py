"""Where a bus was when one of its on-board video events happened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busyard.operators.dimensions import valid_time_join, vehicle_versions

_DAY_SECONDS = 86_400


def _on_clock(day: str, seconds: str) -> Column:
    """Seconds since 1970 on the local clock, from a service day and its seconds."""
    return F.unix_date(day).cast("long") * _DAY_SECONDS + F.col(seconds)


def current_events(event_log: DataFrame, zone: str) -> DataFrame:
    """The latest fetched row of every entry, with its wall-clock time in ``zone`` and that time in seconds."""
    latest = event_log.groupBy("event_log_id").agg(F.max_by(F.struct("site_name", "event_start", "event_label"), "fetched_at").alias("e"))
    since_1970 = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("e.event_start").cast("decimal(18,6)"))
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + since_1970
    wall = latest.select("event_log_id", "e.site_name", "e.event_label", F.convert_timezone(F.lit("UTC"), F.lit(zone), utc).alias("local_time"))
    of_day = F.hour("local_time") * 3600 + F.minute("local_time") * 60 + F.second("local_time")
    return wall.withColumn("at", F.unix_date(F.to_date("local_time")).cast("long") * _DAY_SECONDS + of_day)


def running_trips(trips: DataFrame, stop_visits: DataFrame, network_names: DataFrame) -> DataFrame:
    """Trips with their vehicle's name and the span from first arrival to last departure."""
    spans = stop_visits.groupBy("opd_date", "event_trip").agg(F.min("act_arr_time").alias("first"), F.max("act_dep_time").alias("last"))
    named = valid_time_join(
        trips.select("opd_date", F.col("event_no").alias("event_trip"), "line_id", "vehicle_id"), vehicle_versions(network_names), "vehicle_id", "vehicle_id"
    )
    return named.join(spans, ["opd_date", "event_trip"]).select(
        "opd_date", "event_trip", "line_id", F.col("vehicle_name").alias("site_name"),
        _on_clock("opd_date", "first").alias("started"), _on_clock("opd_date", "last").alias("ended"),
    )


def video_event_places(
    event_log: DataFrame, trips: DataFrame, stop_visits: DataFrame, network_names: DataFrame, zone: str = "America/Los_Angeles"
) -> DataFrame:
    """The trip, line and last stop of every video event; NULL while the bus ran no trip.

    Of several running trips the one that started last counts.  Events meet
    trips per bus and calendar day, so a bus with a long history is spread over
    its days, and a trip past midnight is found on both.  Only the trips that
    have events are then looked up among the stops.
    """
    day = lambda second: F.floor(F.col(second) / _DAY_SECONDS)
    events = current_events(event_log, zone)
    running = running_trips(trips, stop_visits, network_names).where("started <= ended").select(
        "*", F.explode(F.sequence(day("started"), day("ended"))).alias("day")
    )
    met = events.select("event_log_id", "site_name", "at", day("at").alias("day")).join(running, ["site_name", "day"])
    trip = F.max(F.struct("started", "event_trip", "line_id", "opd_date")).alias("trip")
    chosen = met.where("at between started and ended").groupBy("event_log_id", "at").agg(trip).select("event_log_id", "at", "trip.*")
    stops = stop_visits.select("opd_date", "event_trip", _on_clock("opd_date", "act_arr_time").alias("arrived"), "event_no", "point_id")
    stop = F.max(F.struct("arrived", "event_no", "point_id")).alias("stop")
    placed = chosen.join(stops, ["opd_date", "event_trip"]).where("arrived <= at").groupBy("event_log_id", "event_trip", "line_id").agg(stop)
    return events.join(placed, "event_log_id", "left").select(
        "event_log_id", "event_label", "local_time", "event_trip", "line_id", "stop.point_id", (F.col("at") - F.col("stop.arrived")).alias("seconds_since")
    )
