"""Service supplied and consumed: what transit agencies report every month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busyard.functions.measures import MILES_PER_METER, meters_to_miles
from busyard.operators.dimensions import valid_time_join, vehicle_versions, version_timeline
from busyard.operators.stops import TRAINING_VEHICLES, TRIP_KEY, stops_with_readings, trip_rows, trip_window
from busyard.session import checkpoint_root

#: Last day of versions without an end.
OPEN_END = "9999-12-31"


def trip_totals(stop_visits: DataFrame, stop_sensors: DataFrame) -> DataFrame:
    """Per trip: first and last departure, boardings, odometer span and passenger miles.

    ``span`` (metres) and ``passenger_miles`` are NULL without readings; stops
    without one are skipped when looking for the next stop.
    """
    columns = [*TRIP_KEY, "event_no", "act_dep_time", "psngr_in", "load"]
    stops = stops_with_readings(stop_visits.select(columns), stop_sensors, "meters", how="left")
    later = trip_window().orderBy("event_no").rowsBetween(1, Window.unboundedFollowing)
    ahead = F.first("meters", ignorenulls=True).over(later) - F.col("meters")
    return stops.withColumn("miles_x_load", meters_to_miles(ahead, 4) * F.col("load").cast("decimal(20,0)")).groupBy(*TRIP_KEY).agg(
        F.min("act_dep_time").alias("first_departure"), F.max("act_dep_time").alias("last_departure"),
        F.sum("psngr_in").alias("boardings"), (F.max("meters") - F.min("meters")).alias("span"),
        F.sum("miles_x_load").alias("passenger_miles"),
    )


def peak_running(spans: DataFrame, groups: list[str], vehicle: str, start: str, end: str) -> DataFrame:
    """``groups`` and ``peak``: the most vehicles running at one moment, both ends included.

    Spans of one vehicle that touch or overlap count as one.  Starts and ends
    are first counted per second, so the running sum of a group never sees more
    rows than a day has seconds, however many vehicles run.
    """
    order = Window.partitionBy(*groups, vehicle).orderBy(start, end)
    reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col(start) > reached), 1).otherwise(0)
    stretch = F.sum("__begins").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = spans.withColumn("__begins", begins).withColumn("__stretch", stretch).groupBy(*groups, vehicle, "__stretch").agg(
        F.min(start).alias("__start"), F.max(end).alias("__end")
    )
    edge = lambda at, starts, ends: F.struct(F.col(at).alias("at"), F.lit(starts).alias("starts"), F.lit(ends).alias("ends"))
    moments = whole.select(*groups, F.explode(F.array(edge("__start", 1, 0), edge("__end", 0, 1))).alias("edge")).groupBy(*groups, "edge.at").agg(
        F.sum("edge.starts").alias("starts"), F.sum("edge.ends").alias("ends")
    )
    day = Window.partitionBy(*groups).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum(F.col("starts") - F.col("ends")).over(day) + F.col("ends")
    return moments.withColumn("running", running).groupBy(*groups).agg(F.max("running").alias("peak"))


def monthly_service_report(
    stop_visits: DataFrame, stop_sensors: DataFrame, trips: DataFrame, network_names: DataFrame, fleet_register: DataFrame,
    excluded=TRAINING_VEHICLES,
) -> DataFrame:
    """Trips, hours, miles, boardings, passenger miles and peak vehicles per month and type of service.

    The vehicle's number and its register row are those in force that day; of
    overlapping versions the one that began last counts.  Vehicles without a
    register row have a NULL ``service_type``.
    """
    vehicles = version_timeline(vehicle_versions(network_names), ["vehicle_id"]).drop("version_from")
    register = fleet_register.select(
        "vehicle", "servicetype_ntd", F.col("effective_from").alias("valid_from"), F.coalesce("effective_to", F.lit(OPEN_END).cast("date")).alias("valid_until")
    )
    service = trip_rows(trips.where(F.col("trip_role") == "S")).select(*TRIP_KEY, "vehicle_id")
    named = valid_time_join(service, vehicles, "vehicle_id", "vehicle_id").where(~F.col("vehicle_name").isin(*excluded))
    typed = valid_time_join(
        named.withColumn("vehicle", F.col("vehicle_name").try_cast("long")), version_timeline(register, ["vehicle"]).drop("version_from"),
        "vehicle", "vehicle", how="left",
    ).select(*TRIP_KEY, "vehicle_id", F.col("servicetype_ntd").alias("service_type"))
    checkpoint_root(trips.sparkSession)
    operated = typed.join(trip_totals(stop_visits, stop_sensors), list(TRIP_KEY)).withColumn("month", F.trunc("opd_date", "month")).checkpoint()

    sums = operated.groupBy("month", "service_type").agg(
        F.count("*").alias("trips"),
        (F.sum(F.col("last_departure") - F.col("first_departure")) / 3600).alias("vehicle_hours"),
        (F.coalesce(F.sum("span"), F.lit(0)) * float(MILES_PER_METER)).alias("vehicle_miles"),
        F.sum("boardings").alias("boardings"),
        F.coalesce(F.sum("passenger_miles").cast("double"), F.lit(0.0)).alias("passenger_miles"),
    )
    daily = peak_running(operated, ["month", "opd_date", "service_type"], "vehicle_id", "first_departure", "last_departure")
    peaks = daily.groupBy(F.col("month").alias("__month"), F.col("service_type").alias("__type")).agg(F.max("peak").alias("peak_vehicles"))
    same = (F.col("month") == F.col("__month")) & F.col("service_type").eqNullSafe(F.col("__type"))
    return sums.join(peaks, same).drop("__month", "__type")
