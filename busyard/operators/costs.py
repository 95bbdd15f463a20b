"""What vehicles and lines consume: miles, fuel and maintenance labor per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busyard.functions.measures import MILES_PER_METER
from busyard.operators.dimensions import valid_time_join, vehicle_versions, version_timeline
from busyard.operators.stops import TRIP_KEY, stops_with_readings, trip_rows
from busyard.operators.timekeeping import micros_between

VEHICLE_MONTH = ["month", "vehicle_number"]


def trip_use(stop_visits: DataFrame, stop_sensors: DataFrame, trips: DataFrame, network_names: DataFrame) -> DataFrame:
    """``month``, ``vehicle_number``, ``line_id``, ``span`` (odometer metres) and ``boardings`` of every trip with readings.

    The vehicle's number is the one in force that day; of overlapping versions
    the one that began last counts.  Boardings include stops without a reading.
    """
    stops = stops_with_readings(stop_visits.select(*TRIP_KEY, "event_no", "psngr_in"), stop_sensors, "meters", how="left")
    totals = stops.groupBy(*TRIP_KEY).agg(
        (F.max("meters") - F.min("meters")).alias("span"), F.sum("psngr_in").alias("boardings")
    ).where(F.col("span").isNotNull())
    numbers = version_timeline(vehicle_versions(network_names), ["vehicle_id"]).drop("version_from")
    named = valid_time_join(trip_rows(trips).select(*TRIP_KEY, "vehicle_id", "line_id"), numbers, "vehicle_id", "vehicle_id")
    return named.join(totals, list(TRIP_KEY)).select(
        F.trunc("opd_date", "month").alias("month"), F.col("vehicle_name").alias("vehicle_number"), "line_id", "span", "boardings"
    )


def vehicle_monthly_scorecard(use: DataFrame, tickets: DataFrame, labor: DataFrame, network_names: DataFrame) -> DataFrame:
    """Miles run, gallons taken and labor hours spent per month and vehicle number.

    ``use`` comes from ``trip_use`` and ``tickets`` are cleaned fuel tickets.
    Only numbers of listed vehicles count.  Labor needs an end that is not
    before its start; repeated rows count once.  A part without rows is 0.
    """
    listed = vehicle_versions(network_names).select(F.col("vehicle_name").alias("vehicle_number")).distinct()
    zero = F.lit(0.0)
    miles = use.groupBy(*VEHICLE_MONTH).agg((F.sum("span") * float(MILES_PER_METER)).alias("miles")).select(
        *VEHICLE_MONTH, "miles", zero.alias("gallons"), zero.alias("labor_hours")
    )
    fuel = tickets.join(listed, "vehicle_number", "left_semi").select(
        F.trunc("pump_time", "month").alias("month"), "vehicle_number", zero.alias("miles"),
        F.coalesce("total_fuel", zero).alias("gallons"), zero.alias("labor_hours"),
    )
    work = labor.distinct().where(F.col("lab_end_datetime") >= F.col("lab_start_datetime")).select(
        F.trunc("lab_start_datetime", "month").alias("month"), F.col("eq_equip_no").alias("vehicle_number"), zero.alias("miles"),
        zero.alias("gallons"), (micros_between("lab_start_datetime", "lab_end_datetime") / 3.6e9).alias("labor_hours"),
    ).join(listed, "vehicle_number", "left_semi")
    sums = miles.unionByName(fuel).unionByName(work).groupBy(*VEHICLE_MONTH).agg(*(F.sum(c).alias(c) for c in ("miles", "gallons", "labor_hours")))
    return sums.withColumn("labor_hours_per_1000_miles", F.when(F.col("miles") != 0, 1000 * F.col("labor_hours") / F.col("miles")))


def line_resource_use(use: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Fuel and labor per month and line, each vehicle's share divided by the miles it ran there.

    What a vehicle without miles in a month consumed goes to a NULL line, so
    each month adds up to the scorecard.
    """
    per_line = use.groupBy(*VEHICLE_MONTH, "line_id").agg(
        (F.sum("span") * float(MILES_PER_METER)).alias("line_miles"), F.sum("boardings").alias("boardings")
    )
    share = F.when(F.col("miles") != 0, F.col("line_miles") / F.col("miles")).otherwise(0.0)
    divided = per_line.join(scorecard, VEHICLE_MONTH).select(
        "month", "line_id", F.col("line_miles").alias("miles"), (F.col("gallons") * share).alias("gallons"),
        (F.col("labor_hours") * share).alias("labor_hours"), "boardings",
    )
    idle = scorecard.where("miles = 0").select(
        "month", F.lit(None).cast("long").alias("line_id"), "miles", "gallons", "labor_hours", F.lit(0).cast("long").alias("boardings")
    )
    sums = divided.unionByName(idle).groupBy("month", "line_id").agg(*(F.sum(c).alias(c) for c in ("miles", "gallons", "labor_hours", "boardings")))
    return sums.withColumn("gallons_per_boarding", F.when(F.col("boardings") != 0, F.col("gallons") / F.col("boardings")))
