"""Trips whose published stop extract has been overtaken by later sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busyard.functions.measures import MILES_PER_METER
from busyard.operators.dimensions import valid_time_join
from busyard.operators.stops import TRIP_KEY
from busyard.plans.stop_extract import trip_side

#: When the extract of a service day runs: days after it, and the time of day.
SETTLED_AFTER = "INTERVAL '5 06:08:00' DAY TO SECOND"


def stop_extract_corrections(
    stop_visits: DataFrame, stop_operators: DataFrame, stop_sensors: DataFrame, network_points: DataFrame, trips: DataFrame, network_names: DataFrame
) -> DataFrame:
    """Per trip, stops that gained a reading or got a different one after publication, with old and new mileage.

    Only stops that the extract can hold count.  Both readings of a stop come
    from one aggregate over its readings, so re-sent ones collapse before the
    shuffle.
    """
    run_at = F.col("opd_date").cast("timestamp_ntz") + F.expr(SETTLED_AFTER)
    reading = F.struct("meters", "gps_latitude", "gps_longitude", F.coalesce("wheelchair_count", F.lit(0)).alias("lifts"))
    readings = stop_sensors.groupBy("opd_date", "event_no").agg(
        F.max_by(reading, "received_at").alias("current"),
        F.max_by(reading, F.when(F.col("received_at") <= run_at, F.col("received_at"))).alias("published"),
    )
    operators = stop_operators.select("opd_date", F.col("event_no_trip").alias("event_trip"), "act_dep_time")
    stops = stop_visits.select(*TRIP_KEY, "event_no", "point_id", "act_dep_time").dropDuplicates(["opd_date", "event_no"])
    placed = valid_time_join(stops.join(readings, ["opd_date", "event_no"]), network_points.select("point_id", "valid_from", "valid_until"), "point_id", "point_id", how="left_semi")
    held = placed.join(operators, [*TRIP_KEY, "act_dep_time"], "left_semi").join(
        trip_side(trips, network_names).select(*TRIP_KEY), list(TRIP_KEY), "left_semi"
    )
    miles = lambda side: (F.max(f"{side}.meters") - F.min(f"{side}.meters")) * float(MILES_PER_METER)
    new = F.col("published").isNull()
    return held.groupBy(*TRIP_KEY).agg(
        F.count_if(new).alias("added"), F.count_if(~new & (F.col("published") != F.col("current"))).alias("changed"),
        miles("published").alias("published_miles"), miles("current").alias("current_miles"),
    ).where("added + changed > 0")
