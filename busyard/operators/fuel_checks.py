"""Fuel tickets checked against what the buses did on the road."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busyard.functions.calendar import service_moment
from busyard.functions.measures import MILES_PER_METER
from busyard.operators.asof import as_of_join
from busyard.operators.dimensions import vehicle_versions
from busyard.operators.stops import TRIP_KEY, latest_readings, trip_rows


def odometer_readings(stop_visits: DataFrame, stop_sensors: DataFrame, trips: DataFrame) -> DataFrame:
    """Odometer at every stop departure: ``vehicle_id``, ``read_at``, ``event_no`` and ``meters``.

    Copies of a stop give equal readings and are left in.
    """
    newest = latest_readings(stop_sensors).select("opd_date", "event_no", "meters")
    stops = stop_visits.select(*TRIP_KEY, "event_no", "act_dep_time").join(newest, ["opd_date", "event_no"])
    return stops.join(trip_rows(trips).select(*TRIP_KEY, "vehicle_id"), list(TRIP_KEY)).select(
        "vehicle_id", service_moment("opd_date", "act_dep_time").alias("read_at"), "event_no", "meters"
    )


def fuel_odometer_check(
    tickets: DataFrame, electric: DataFrame, stop_visits: DataFrame, stop_sensors: DataFrame, trips: DataFrame, network_names: DataFrame
) -> DataFrame:
    """Each ticket's odometer beside the vehicle's last reading on the road before fueling.

    ``tickets`` are cleaned tickets.  Those without an odometer, of vehicles
    unknown that day and of electric vehicles (whose odometer is not the
    ticket's own) are left out.  The reading may be of any age; without one,
    ``event_no``, ``road_miles`` and ``difference`` are NULL.
    """
    listed = vehicle_versions(network_names).withColumnRenamed("vehicle_name", "vehicle_number")
    fueled = (
        tickets.where(F.col("odometer").isNotNull()).select("file_name", "line_no", "vehicle_number", "odometer", "pump_time")
        .join(electric.select(F.col("eq_equip_no").alias("vehicle_number")), "vehicle_number", "left_anti")
        .join(listed, "vehicle_number").where(F.to_date("pump_time").between(F.col("valid_from"), F.col("valid_until")))
        .drop("valid_from", "valid_until").distinct()
    )
    readings = odometer_readings(stop_visits, stop_sensors, trips)
    matched = as_of_join(fueled, readings, "vehicle_id", "pump_time", "read_at", "reading")
    # A number may belong to several vehicles; their readings compete.
    latest = matched.groupBy("file_name", "line_no", "vehicle_number", "odometer").agg(F.max("reading").alias("reading"))
    road_miles = F.col("reading.meters") * float(MILES_PER_METER)
    return latest.select(
        "file_name", "line_no", "vehicle_number", "odometer", "reading.event_no", road_miles.alias("road_miles"),
        (F.col("odometer") - road_miles).alias("difference"),
    )
