"""Ridership, punctuality and operator aggregates over stop events.

Counting distinct values is done in two grouping steps (first by the finer
key, then by the report key) instead of ``countDistinct`` next to sums, so
every step is an ordinary partial aggregate that combines map-side; a hot
stop point or route therefore never lands whole in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busyard.functions.calendar import time_period
from busyard.functions.text import has_flag
from busyard.operators.dimensions import line_versions, valid_time_join
from busyard.operators.stops import EVENT_KEY, TRIP_KEY, distinct_stops, stops_with_readings, tasks_for, trip_rows, with_trips


def service_stops(stop_visits: DataFrame, trips: DataFrame) -> DataFrame:
    """Distinct stop events of service trips, with their trip columns."""
    return with_trips(distinct_stops(stop_visits), trips.where(F.col("trip_role") == "S"))


def route_daily_ridership(stop_visits: DataFrame, trips: DataFrame, network_names: DataFrame) -> DataFrame:
    """Daily boardings, alightings and operated service trips per route number."""
    per_trip = (
        service_stops(stop_visits, trips)
        .groupBy(*TRIP_KEY, "line_id")
        .agg(F.sum("psngr_in").alias("b"), F.sum("psngr_out").alias("a"))
    )
    routed = valid_time_join(per_trip, line_versions(network_names), "line_id", "line_id")
    # Two versions with the same route text count the trip's stops twice but the trip once.
    per_route_trip = routed.groupBy("opd_date", "route", "event_trip").agg(F.sum("b").alias("b"), F.sum("a").alias("a"))
    return per_route_trip.groupBy("opd_date", "route").agg(
        F.count("*").alias("trips"), F.sum("b").alias("boardings"), F.sum("a").alias("alightings")
    )


def stop_period_boardings(stop_visits: DataFrame, trips: DataFrame) -> DataFrame:
    """Boardings, alightings, visits and active days per stop point and time-of-day band."""
    rows = service_stops(stop_visits, trips).select(
        "point_id", time_period("nom_dep_time").alias("time_period"), "opd_date", "psngr_in", "psngr_out"
    )
    per_day = rows.groupBy("point_id", "time_period", "opd_date").agg(
        F.count("*").alias("v"), F.sum("psngr_in").alias("b"), F.sum("psngr_out").alias("a")
    )
    return per_day.groupBy("point_id", "time_period").agg(
        F.sum("v").alias("visits"),
        F.count("*").alias("days"),
        F.sum("b").alias("boardings"),
        F.sum("a").alias("alightings"),
    )


def busiest_stops_daily(stop_visits: DataFrame, top: int = 10) -> DataFrame:
    """For each service day, the ``top`` stop points with the most boardings (ties by point_id)."""
    per_point = distinct_stops(stop_visits, by=("opd_date", "event_no")).groupBy("opd_date", "point_id").agg(
        F.sum("psngr_in").alias("boardings")
    )
    w = Window.partitionBy("opd_date").orderBy(F.desc("boardings"), "point_id")
    return (
        per_point.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("opd_date", F.col("rank").cast("int"), "point_id", "boardings")
    )


def on_time_performance(stop_visits: DataFrame, trips: DataFrame, early: int = 60, late: int = 300) -> DataFrame:
    """Share of timing-point arrivals that are early, on time or late, per line and day."""
    obs = service_stops(
        stop_visits.where(F.col("nom_arr_time").isNotNull() & has_flag("point_role", "T")), trips
    )
    dev = F.col("act_arr_time") - F.col("nom_arr_time")
    counts = obs.groupBy("opd_date", "line_id").agg(
        F.count("*").alias("observed"),
        F.count_if(dev < -early).alias("early"),
        F.count_if(dev.between(-early, late)).alias("on_time"),
        F.count_if(dev > late).alias("late"),
    )
    return counts.select(
        "opd_date", "line_id", "observed", "early", "on_time", "late",
        (F.col("on_time") / F.col("observed")).alias("on_time_share"),
    )


def wheelchair_lift_usage(stop_visits: DataFrame, stop_sensors: DataFrame, trips: DataFrame) -> DataFrame:
    """Monthly wheelchair lift uses per line."""
    lifts = stops_with_readings(stop_visits, stop_sensors, "wheelchair_count", how="left")
    rows = lifts.join(trip_rows(trips).select("opd_date", "event_trip", "line_id"), list(TRIP_KEY)).select(
        F.trunc("opd_date", "month").alias("month"),
        "line_id",
        F.coalesce("wheelchair_count", F.lit(0)).alias("lift"),
    )
    return rows.groupBy("month", "line_id").agg(
        F.sum("lift").alias("lift_uses"), F.count_if(F.col("lift") > 0).alias("stops_with_lift")
    )


def operator_daily_span(stop_operators: DataFrame) -> DataFrame:
    """Per operator and day: trips driven, departures logged, first and last departure."""
    rows = stop_operators.where(F.col("employee_id").isNotNull()).select(
        "opd_date", "employee_id", "event_no_trip", "act_dep_time"
    ).distinct()
    per_trip = rows.groupBy("opd_date", "employee_id", "event_no_trip").agg(
        F.count("*").alias("d"), F.min("act_dep_time").alias("lo"), F.max("act_dep_time").alias("hi")
    )
    return per_trip.groupBy("opd_date", "employee_id").agg(
        F.count("*").alias("trips"),
        F.sum("d").alias("departures"),
        F.min("lo").alias("first_departure"),
        F.max("hi").alias("last_departure"),
    )


def dwell_time_quantiles(stop_visits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile dwell per stop point (exact visit count).

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot point
    is summarised map-side; with ``accuracy`` 10000 the rank error is at most
    n/10000.
    """
    rows = distinct_stops(stop_visits, by=("opd_date", "event_no"))
    return rows.groupBy("point_id").agg(
        F.count("*").alias("visits"),
        F.percentile_approx("act_dwelltime", 0.5, accuracy).alias("p50"),
        F.percentile_approx("act_dwelltime", 0.9, accuracy).alias("p90"),
    )


def segment_run_time_quantiles(stop_visits: DataFrame, trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median running time between consecutive stops per line, segment and band.

    A segment's runs meet in one task, as a sketch per segment and task would
    add up to more than the runs themselves where there are many tasks.
    """
    tasks = tasks_for(stop_visits)
    stops = distinct_stops(stop_visits, tasks=tasks)
    w = Window.partitionBy(*TRIP_KEY).orderBy("event_no")
    pairs = stops.select(
        *TRIP_KEY,
        F.col("point_id").alias("from_point"),
        F.lead("point_id").over(w).alias("to_point"),
        (F.lead("act_arr_time").over(w) - F.col("act_dep_time")).alias("run"),
        F.lead("event_no").over(w).alias("next_event"),
    ).where(F.col("next_event").isNotNull())
    group = ["line_id", "from_point", "to_point", "time_period"]
    rows = pairs.join(trip_rows(trips).select(*TRIP_KEY, "line_id", "nom_dep_time"), list(TRIP_KEY)).select(
        "line_id", "from_point", "to_point", time_period("nom_dep_time").alias("time_period"), "run"
    )
    return rows.repartition(tasks, *group).groupBy(*group).agg(
        F.count("*").alias("runs"), F.percentile_approx("run", 0.5, accuracy).alias("p50")
    )


def distinct_operators_per_line(stop_operators: DataFrame, trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of different operators per line and month (HyperLogLog++)."""
    ops = stop_operators.where(F.col("employee_id").isNotNull()).select(
        "opd_date", F.col("event_no_trip").alias("event_trip"), "employee_id"
    )
    rows = ops.join(trip_rows(trips).select("opd_date", "event_trip", "line_id"), list(TRIP_KEY))
    return rows.groupBy(F.trunc("opd_date", "month").alias("month"), "line_id").agg(
        F.approx_count_distinct("employee_id", rsd).alias("operators")
    )


def late_sensor_uploads(stop_sensors: DataFrame, lag_days: int = 5, cutoff_time: str = "06:08:00") -> DataFrame:
    """Per service day: readings first received after the settling cut-off, and readings revised after it.

    The cut-off of day D is D + ``lag_days`` at ``cutoff_time`` wall clock,
    the moment the daily extract of D runs.
    """
    per_event = stop_sensors.groupBy("opd_date", "event_no").agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    h, m, s = (int(x) for x in cutoff_time.split(":"))
    cutoff = F.date_add("opd_date", lag_days).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(h), F.lit(m), F.lit(s)
    )
    flagged = per_event.select(
        "opd_date",
        (F.col("first") > cutoff).alias("late"),
        ((F.col("first") <= cutoff) & (F.col("last") > cutoff)).alias("revised"),
    )
    out = flagged.groupBy("opd_date").agg(
        F.count("*").alias("events"), F.count_if("late").alias("late"), F.count_if("revised").alias("revised")
    )
    return out.withColumn("late_share", F.col("late") / F.col("events"))


def duplicate_operator_departures(stop_operators: DataFrame) -> DataFrame:
    """Departures logged under more than one operator badge.

    The stop extract joins operators before its trip sums, so each extra
    badge counts the departure's stop again; this lists them for correction.
    """
    rows = stop_operators.where(F.col("employee_id").isNotNull()).select(
        "opd_date", "event_no_trip", "act_dep_time", "employee_id"
    ).distinct()
    return (
        rows.groupBy("opd_date", "event_no_trip", "act_dep_time")
        .agg(F.count("*").alias("operators"), F.array_sort(F.collect_list("employee_id")).alias("employee_ids"))
        .where(F.col("operators") > 1)
    )


def stops_without_readings(stop_visits: DataFrame, stop_sensors: DataFrame) -> DataFrame:
    """Per service day: stop events with no sensor reading at all, which drop out of mileage and the extract."""
    tasks = tasks_for(stop_visits)
    events = distinct_stops(stop_visits, EVENT_KEY, tasks).select(*EVENT_KEY)
    readings = stop_sensors.select(*EVENT_KEY).repartition(tasks, *EVENT_KEY).distinct()
    missing = events.join(readings, ["opd_date", "event_no"], "left_anti")
    per_day = events.groupBy("opd_date").agg(F.count("*").alias("events"))
    miss = missing.groupBy("opd_date").agg(F.count("*").alias("without_reading"))
    return per_day.join(miss, "opd_date").select(
        "opd_date", "events", "without_reading", (F.col("without_reading") / F.col("events")).alias("share")
    )
