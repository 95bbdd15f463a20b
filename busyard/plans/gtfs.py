"""Operated service as GTFS feeds: the journeys riders could really make.

Every month of service is a feed of its own, complete in itself, so months are
written in parallel and an old month can be published again alone.  Within a
feed each service day is a service.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busyard.operators.stops import TRIP_KEY, distinct_stops, tasks_for, trip_rows
from busyard.session import scratch_path
from busyard.sources.csv import write_day_files

AGENCY = {
    "agency_id": "1", "agency_name": "Bus operator", "agency_url": "https://example.org", "agency_timezone": "America/Los_Angeles",
}
#: GTFS codes: a bus route; service added on a date.
BUS, ADDED = 3, 1
#: Each ID with the file that defines it and the files that use it.
IDS = {
    "agency_id": ("agency", ["routes"]),
    "stop_id": ("stops", ["stop_times"]),
    "route_id": ("routes", ["trips"]),
    "service_id": ("calendar_dates", ["trips"]),
    "trip_id": ("trips", ["stop_times"]),
}


def _clock(seconds: Column) -> Column:
    """``HH:MM:SS``; hours go on after 24."""
    part = lambda value: F.floor(value).cast("int")
    return F.format_string("%02d:%02d:%02d", part(seconds / 3600), part(seconds % 3600 / 60), part(seconds % 60))


def operated_stop_times(stop_visits: DataFrame, trips: DataFrame, network_points: DataFrame) -> DataFrame:
    """Stop times of service trips with two known stops or more, with ``opd_date``, ``line_id`` and ``feed`` (the month).

    Times never run backwards: each is raised to the latest one before it on the trip, and to midnight.
    """
    known = distinct_stops(stop_visits.select(*TRIP_KEY, "event_no", "point_id", "act_arr_time", "act_dep_time")).join(
        network_points.select("point_id"), "point_id", "left_semi"
    )
    service = trip_rows(trips.where("trip_role = 'S'")).select(*TRIP_KEY, "line_id").dropDuplicates(list(TRIP_KEY))
    trip = Window.partitionBy(*TRIP_KEY)
    order = trip.orderBy("event_no")
    so_far, before = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)
    arrival = F.greatest(F.max("act_arr_time").over(so_far), F.max("act_dep_time").over(before), F.lit(0))
    departure = F.greatest(F.max("act_arr_time").over(so_far), F.max("act_dep_time").over(so_far), F.lit(0))
    timed = known.join(service, list(TRIP_KEY)).withColumns({
        "arrival": arrival, "departure": departure, "stop_sequence": F.row_number().over(order), "stops": F.count("*").over(trip),
    })
    return timed.where("stops > 1").select(
        F.trunc("opd_date", "month").alias("feed"), "opd_date", "line_id", F.col("event_trip").cast("string").alias("trip_id"),
        _clock(F.col("arrival")).alias("arrival_time"), _clock(F.col("departure")).alias("departure_time"),
        F.col("point_id").cast("string").alias("stop_id"), "stop_sequence",
    )


def feed_files(stop_times: DataFrame, network_points: DataFrame, network_names: DataFrame, agency: dict[str, str]) -> dict[str, DataFrame]:
    """The rows of every feed file, each with ``feed``.

    Stops and routes carry the names of their latest version; a line without one is named by its ID.
    """
    service_id = F.date_format("opd_date", "yyyyMMdd").alias("service_id")
    first = stop_times.where("stop_sequence = 1")
    latest = lambda *columns: F.max_by(F.struct(*columns), F.struct("valid_from", "valid_until", *columns)).alias("latest")
    points = network_points.groupBy(F.col("point_id").cast("string").alias("stop_id")).agg(latest("point_name", "gps_latitude", "gps_longitude"))
    lines = network_names.where("kind = 'line'").groupBy(F.col("object_id").alias("line_id")).agg(latest("short_name"))
    route_id = F.col("line_id").cast("string")
    return {
        "agency": stop_times.select("feed").distinct().select("feed", *(F.lit(value).alias(name) for name, value in agency.items())),
        "stops": stop_times.select("feed", "stop_id").distinct().join(points, "stop_id").select(
            "feed", "stop_id", F.col("latest.point_name").alias("stop_name"), F.col("latest.gps_latitude").alias("stop_lat"),
            F.col("latest.gps_longitude").alias("stop_lon"),
        ),
        "routes": first.select("feed", "line_id").distinct().join(lines, "line_id", "left").select(
            "feed", route_id.alias("route_id"), F.lit(agency["agency_id"]).alias("agency_id"),
            F.coalesce("latest.short_name", route_id).alias("route_short_name"), F.lit(BUS).alias("route_type"),
        ),
        "trips": first.select("feed", route_id.alias("route_id"), service_id, "trip_id"),
        "stop_times": stop_times.select("feed", "trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence"),
        "calendar_dates": first.select("feed", "opd_date").distinct().select(
            "feed", service_id, F.date_format("opd_date", "yyyyMMdd").alias("date"), F.lit(ADDED).alias("exception_type")
        ),
    }


def broken_ids(files: dict[str, DataFrame]) -> DataFrame:
    """IDs that a feed uses without defining them, or defines more than once."""
    found = None
    for column, (home, users) in IDS.items():
        for name in (home, *users):
            ids = files[name].select("feed", F.lit(column).alias("column"), F.col(column).alias("id"), F.lit(int(name == home)).alias("defined"))
            found = ids if found is None else found.unionByName(ids)
    return found.groupBy("feed", "column", "id").agg(F.sum("defined").alias("definitions")).where("definitions <> 1 or id is null")


def publish_operated_service(
    stop_visits: DataFrame, trips: DataFrame, network_points: DataFrame, network_names: DataFrame, path: str, agency: dict[str, str] = AGENCY
) -> DataFrame:
    """Write ``<path>/<yyyy-mm>/<file>.txt`` for every month of service and return all stop times.

    Nothing is published if an ID does not stand exactly once in the file that defines it.
    """
    spark = stop_visits.sparkSession
    worked_out = operated_stop_times(stop_visits, trips, network_points)
    kept = scratch_path(spark, "operated-stop-times")
    worked_out.write.parquet(kept)
    stop_times = spark.read.schema(worked_out.schema).parquet(kept)
    files = feed_files(stop_times, network_points, network_names, agency)
    broken = broken_ids(files).limit(5).collect()
    if broken:
        raise ValueError(f"IDs not defined exactly once, for example {[(str(r.feed), r.column, r.id) for r in broken]}")
    months = sorted(row.feed for row in files["agency"].select("feed").collect())
    # A month of trips, and of their stops, can be more than one task can sort.
    order = {"trips": ["trip_id"], "stop_times": ["trip_id", "stop_sequence"]}
    for name, rows in files.items():
        if months:
            write_day_files(
                rows, path, "feed", months, lambda month: f"{month:%Y-%m}/{name}.txt", order.get(name),
                tasks_for(rows) if name in order else None,
            )
    return files["stop_times"].drop("feed")
