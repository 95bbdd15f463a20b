"""Stop-event operators: one row per logged stop of a vehicle on a trip.

Partitioning plan.  Stop rows are the largest table.  Every per-trip window
is partitioned by (opd_date, event_trip), the same key the trip join uses, so
a stop row is shuffled once for the trip side of the plan; deduplication is
folded into that shuffle.  A trip has a bounded number of stops, so no window
partition can grow with the data; a hot stop point only appears inside
grouping keys, where partial (map-side) aggregation absorbs it.  The number of
partitions grows with the stop rows, so that a task's memory does not.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busyard.functions.calendar import direction_code, service_key, time_period
from busyard.functions.measures import meters_to_miles, stop_offset_feet
from busyard.functions.text import has_flag
from busyard.operators.dimensions import line_versions, valid_time_join, vehicle_versions

#: Training coaches, never part of passenger service.
TRAINING_VEHICLES = ("1001", "1002", "1003")

TRIP_KEY = ("opd_date", "event_trip")
EVENT_KEY = ("opd_date", "event_no")

#: Stop rows that one task holds at a time.  Its sorts and hash tables take a few hundred megabytes for them.
ROWS_PER_TASK = 250_000


def lagged_service_day(df: DataFrame, as_of, lag_days: int = 5, day_col: str = "opd_date") -> DataFrame:
    """Rows of the service day ``lag_days`` before ``as_of`` (the daily extract's settled day).

    ``as_of`` is an argument, never the clock, so a rerun of an old day gives
    the same rows; the filter reaches the Parquet scan.
    """
    return df.where(F.col(day_col) == F.date_sub(F.lit(as_of).cast("date"), lag_days))


def trip_window() -> Window:
    return Window.partitionBy(*TRIP_KEY)


def tasks_for(rows: DataFrame) -> int:
    """Number of partitions in which no task gets many more than ``ROWS_PER_TASK`` of ``rows``.

    Counting the rows of a Parquet table reads only the files' footers.
    """
    return max(math.ceil(rows.count() / ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism)


def distinct_stops(stop_visits: DataFrame, by: tuple[str, ...] = TRIP_KEY, tasks: int | None = None) -> DataFrame:
    """One row per stop event (rows with the same event_no are copies).

    The rows are hash-partitioned by ``by`` first; the de-duplication then
    reuses that partitioning, and so do later joins and windows on the same
    key, so the stop rows cross the network once.  There are ``tasks``
    partitions, by default as many as the stop rows need.
    """
    keys = list(dict.fromkeys([*by, "event_no"]))
    return stop_visits.repartition(tasks or tasks_for(stop_visits), *by).dropDuplicates(keys)


def latest_readings(stop_sensors: DataFrame, tasks: int | None = None) -> DataFrame:
    """The newest sensor reading of every stop event (latest ``received_at``).

    ``max_by`` keeps fixed-width buffers, so this is a partial hash
    aggregate: re-sent readings collapse map-side before the shuffle.
    Readings with the same event and ``received_at`` are copies, so ties
    cannot pick different values.  With ``tasks`` the readings come in so many
    partitions by event, as a join with equally many of stop rows needs them.
    """
    if tasks:
        stop_sensors = stop_sensors.repartition(tasks, *EVENT_KEY)
    cols = ["meters", "gps_latitude", "gps_longitude", "wheelchair_count"]
    return stop_sensors.groupBy("opd_date", "event_no").agg(
        F.max("received_at").alias("received_at"), *[F.max_by(c, "received_at").alias(c) for c in cols]
    )


def stops_with_readings(stop_visits: DataFrame, stop_sensors: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
    """Distinct stop events with ``columns`` of their newest reading, partitioned by trip."""
    tasks = tasks_for(stop_visits)
    newest = latest_readings(stop_sensors, tasks).select(*EVENT_KEY, *columns)
    return distinct_stops(stop_visits, EVENT_KEY, tasks).join(newest, list(EVENT_KEY), how).repartition(tasks, *TRIP_KEY)


def trip_rows(trips: DataFrame) -> DataFrame:
    """Trips keyed like stops: ``event_no`` becomes ``event_trip``."""
    return trips.withColumnRenamed("event_no", "event_trip")


def with_trips(stops: DataFrame, trips: DataFrame, how: str = "inner") -> DataFrame:
    """Attach each stop's trip row (same service day, trip number)."""
    return stops.join(trip_rows(trips), list(TRIP_KEY), how)


def in_service_trips(trips: DataFrame, network_names: DataFrame, excluded=TRAINING_VEHICLES) -> DataFrame:
    """Service trips (role ``S``) whose vehicle has a valid version not named as a training coach.

    A semi-join: extra vehicle versions do not multiply the trip.
    """
    veh = vehicle_versions(network_names).where(~F.col("vehicle_name").isin(*excluded))
    cond = (
        (trips["vehicle_id"] == veh["vehicle_id"])
        & trips["opd_date"].between(veh["valid_from"], veh["valid_until"])
    )
    return trips.where(F.col("trip_role") == "S").join(veh, cond, "left_semi")


def miles_2dp(meters: Column) -> Column:
    """Metres to miles rounded to 4 places, then to 2, as a double."""
    return F.round(meters_to_miles(meters, 4), 2).cast("double")


def in_service_stop_mileage(
    stop_visits: DataFrame, stop_sensors: DataFrame, trips: DataFrame, network_names: DataFrame
) -> DataFrame:
    """For each logged stop of each in-service trip: miles run so far, boardings, time band.

    Only stops with a sensor reading take part; the reading is the newest one.
    Mileage is the running max minus the running min of the odometer over
    the trip's stops up to this one, so it is 0 at the first stop and never
    decreases.
    """
    stops = stops_with_readings(stop_visits, stop_sensors, "meters")
    trips_kept = trip_rows(in_service_trips(trips, network_names)).select("opd_date", "event_trip", "nom_dep_time")
    rows = stops.join(trips_kept, list(TRIP_KEY))
    w = trip_window().orderBy("event_no")
    return rows.select(
        "opd_date",
        "event_trip",
        "event_no",
        "point_id",
        "psngr_in",
        miles_2dp(F.max("meters").over(w) - F.min("meters").over(w)).alias("train_mileage"),
        time_period("nom_dep_time").alias("time_period"),
    )


def segment_passenger_miles(stop_visits: DataFrame, stop_sensors: DataFrame) -> DataFrame:
    """Odometer miles to the next logged stop of the trip, and those miles times the load.

    Stops without a sensor reading are skipped when looking for the next
    stop; the last stop of a trip has NULLs.
    """
    stops = stops_with_readings(stop_visits, stop_sensors, "meters")
    w = trip_window().orderBy("event_no")
    seg = meters_to_miles(F.lead("meters").over(w) - F.col("meters"), 4)
    return stops.select(
        "opd_date",
        "event_trip",
        "event_no",
        seg.alias("seg"),
        "load",
    ).select(
        "opd_date",
        "event_trip",
        "event_no",
        F.col("seg").cast("double").alias("segment_miles"),
        (F.col("seg") * F.col("load").cast("decimal(20,0)")).cast("double").alias("passenger_miles"),
    )


def trip_passenger_miles(stop_visits: DataFrame, stop_sensors: DataFrame) -> DataFrame:
    """Per trip: summed passenger miles (NULL for a trip with a single logged stop)."""
    stops = stops_with_readings(stop_visits, stop_sensors, "meters")
    w = trip_window().orderBy("event_no")
    pm = meters_to_miles(F.lead("meters").over(w) - F.col("meters"), 4) * F.col("load").cast("decimal(20,0)")
    return (
        stops.select(*TRIP_KEY, pm.alias("pm"))
        .groupBy(*TRIP_KEY)
        .agg(F.sum("pm").cast("double").alias("passenger_miles"))
    )


def trip_ridership_totals(stop_visits: DataFrame) -> DataFrame:
    """Per trip: balanced and raw boardings and alightings and the number of stops."""
    return (
        distinct_stops(stop_visits)
        .groupBy(*TRIP_KEY)
        .agg(
            F.count("*").alias("stops"),
            F.sum("psngr_in").alias("bal_boardings"),
            F.sum("psngr_out").alias("bal_alightings"),
            F.sum("psngr_in_org").alias("raw_boardings"),
            F.sum("psngr_out_org").alias("raw_alightings"),
        )
    )


def schedule_status(
    trip_role: Column, point_id: Column, point_id_dep: Column, point_id_end: Column, point_role: Column
) -> Column:
    """0 off-service; else 5 first point, 6 last point, 4 timing point, 2 other (first match)."""
    return (
        F.when(trip_role != "S", F.lit(0))
        .when(point_id == point_id_dep, F.lit(5))
        .when(point_id == point_id_end, F.lit(6))
        .when(has_flag(point_role, "T"), F.lit(4))
        .otherwise(F.lit(2))
        .cast("long")
    )


def stop_status_flags(stop_visits: DataFrame, stop_sensors: DataFrame, trips: DataFrame) -> DataFrame:
    """Door, lift, data-source and schedule-status codes per stop event."""
    tasks = tasks_for(stop_visits)
    stops = with_trips(distinct_stops(stop_visits, tasks=tasks), trips).repartition(tasks, *EVENT_KEY)
    readings = latest_readings(stop_sensors, tasks).select(*EVENT_KEY, "wheelchair_count")
    rows = stops.join(readings, list(EVENT_KEY), "left")
    return rows.select(
        "opd_date",
        "event_no",
        F.when(has_flag("point_action", "O"), 1).otherwise(0).cast("long").alias("door"),
        F.coalesce("wheelchair_count", F.lit(0)).cast("long").alias("lift"),
        F.when(F.col("point_code").isNull(), 1).otherwise(2).cast("long").alias("data_source"),
        schedule_status(
            F.col("trip_role"), F.col("point_id"), F.col("point_id_dep"), F.col("point_id_end"), F.col("point_role")
        ).alias("schedule_status"),
    )


def trip_service_attributes(
    trips: DataFrame, network_names: DataFrame, excluded=TRAINING_VEHICLES
) -> DataFrame:
    """Trip-level columns of the stop extract for in-service trips.

    One row per trip, valid line version and valid vehicle version
    (overlapping versions multiply, as the extract's inner joins do).
    """
    t = valid_time_join(trips, line_versions(network_names), "line_id", "line_id")
    t = valid_time_join(t, vehicle_versions(network_names), "vehicle_id", "vehicle_id")
    t = t.where((F.col("trip_role") == "S") & ~F.col("vehicle_name").isin(*excluded))
    return t.select(
        F.col("opd_date").alias("service_date"),
        F.col("event_no").alias("trip_number"),
        F.col("time_grp_id").alias("trip_id"),
        F.col("block_name").alias("train"),
        F.col("route").cast("long").alias("route_number"),
        F.col("vehicle_name").cast("long").alias("vehicle_number"),
        F.col("direction").alias("directional"),
        direction_code("direction").alias("direction"),
        service_key("week_day_name", "daytype_name", "day_of_week").alias("service_key"),
        time_period("nom_dep_time").alias("time_period"),
    )


def stop_distance_measures(
    stop_visits: DataFrame,
    stop_operators: DataFrame,
    stop_sensors: DataFrame,
    network_points: DataFrame,
    trips: DataFrame,
    start=None,
    end=None,
) -> DataFrame:
    """Pattern distance, running trip mileage and stop offset per joined stop row.

    The stop rows of the day range are inner-joined to operators, all sensor
    readings, valid point versions and trips; every match is a row.  Windows
    use RANGE frames, so rows sharing an event_no share their values.
    """
    s = stop_visits
    if start is not None:
        s = s.where(F.col("opd_date") >= F.lit(start).cast("date"))
    if end is not None:
        s = s.where(F.col("opd_date") <= F.lit(end).cast("date"))
    ops = stop_operators.select(
        "opd_date", F.col("event_no_trip").alias("event_trip"), "act_dep_time", "employee_id"
    )
    sens = stop_sensors.select(
        "opd_date", "event_no", "meters", F.col("gps_latitude").alias("obs_lat"), F.col("gps_longitude").alias("obs_lon")
    )
    pts = network_points.select(
        "point_id", F.col("gps_latitude").alias("plan_lat"), F.col("gps_longitude").alias("plan_lon"), "valid_from", "valid_until"
    )
    rows = s.join(ops, ["opd_date", "event_trip", "act_dep_time"]).join(sens, ["opd_date", "event_no"])
    rows = valid_time_join(rows, pts, "point_id", "point_id")
    rows = rows.join(trip_rows(trips).select("opd_date", "event_trip", "nom_meter_pattern"), list(TRIP_KEY))
    w_asc = trip_window().orderBy("event_no")
    dist_left = F.sum("nom_meters").over(w_asc.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    return rows.select(
        "opd_date",
        "event_trip",
        "event_no",
        "employee_id",
        miles_2dp(F.col("nom_meter_pattern") - dist_left).alias("pattern_distance"),
        miles_2dp(F.max("meters").over(w_asc) - F.min("meters").over(w_asc)).alias("train_mileage"),
        F.round(F.round(stop_offset_feet("plan_lat", "plan_lon", "obs_lat", "obs_lon"), 6).cast("decimal(24,6)"), 2)
        .cast("double")
        .alias("location_distance"),
    )


def stop_headways(stop_visits: DataFrame, trips: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Seconds since the previous departure of the same line and direction from the same point that day.

    A busy point can hold a large share of all departures, so the ordered
    scan is cut into clock-hour buckets: inside a bucket ``lag`` finds the
    previous departure; the first departure of a bucket takes the last
    departure of the nearest earlier non-empty bucket, found among the first
    departures alone.  No window partition holds more than one hour of one
    point's departures.
    """
    group = ["opd_date", "line_id", "direction", "point_id"]
    tasks = tasks_for(stop_visits)
    rows = with_trips(distinct_stops(stop_visits, tasks=tasks), trips.where(F.col("trip_role") == "S")).select(
        *group, "event_no", "act_dep_time", F.floor(F.col("act_dep_time") / bucket_seconds).alias("bucket")
    )
    in_bucket = Window.partitionBy(*group, "bucket")
    rows = rows.where(F.col("bucket").isNotNull()).repartition(tasks, *group, "bucket").withColumns({
        "previous": F.lag("act_dep_time").over(in_bucket.orderBy("act_dep_time", "event_no")),
        "bucket_last": F.max("act_dep_time").over(in_bucket),
    })
    first = rows.where(F.col("previous").isNull()).repartition(tasks, *group).withColumn(
        "previous", F.lag("bucket_last").over(Window.partitionBy(*group).orderBy("bucket"))
    )
    return rows.where(F.col("previous").isNotNull()).unionByName(first).select(
        *group, "event_no", "act_dep_time", (F.col("act_dep_time") - F.col("previous")).alias("headway")
    )


def vehicle_trip_chain(stop_visits: DataFrame, trips: DataFrame) -> DataFrame:
    """Each vehicle's trips of a day in scheduled order with the layover before each trip.

    Copies of a stop row do not change a min or a max, so the per-trip
    aggregate needs no de-duplication and combines map-side.
    """
    spans = stop_visits.groupBy(*TRIP_KEY).agg(
        F.min("act_dep_time").alias("first_departure"), F.max("act_arr_time").alias("last_arrival")
    )
    rows = trip_rows(trips).join(spans, list(TRIP_KEY))
    w = Window.partitionBy("opd_date", "vehicle_id").orderBy("nom_dep_time", "event_trip")
    return rows.select(
        "opd_date",
        "vehicle_id",
        F.col("event_trip").alias("event_no"),
        F.row_number().over(w).alias("seq"),
        "first_departure",
        "last_arrival",
        (F.col("first_departure") - F.lag("last_arrival").over(w)).alias("layover"),
    )


def vehicle_daily_mileage(stop_visits: DataFrame, stop_sensors: DataFrame, trips: DataFrame) -> DataFrame:
    """Odometer miles per vehicle and service day, total and in passenger service."""
    stops = stops_with_readings(stop_visits, stop_sensors, "meters")
    spans = stops.groupBy(*TRIP_KEY).agg((F.max("meters") - F.min("meters")).alias("span"))
    rows = trip_rows(trips).join(spans, list(TRIP_KEY))
    return rows.groupBy("opd_date", "vehicle_id").agg(
        F.count("*").alias("trips"),
        F.round(meters_to_miles(F.sum("span"), 14), 2).cast("double").alias("miles"),
        F.round(
            meters_to_miles(F.coalesce(F.sum(F.when(F.col("trip_role") == "S", F.col("span"))), F.lit(0)), 14), 2
        )
        .cast("double")
        .alias("service_miles"),
    )


def point_gps_offsets(stop_visits: DataFrame, stop_sensors: DataFrame, network_points: DataFrame) -> DataFrame:
    """How far observed stop positions fall from each point's planned position, in feet."""
    tasks = tasks_for(stop_visits)
    readings = latest_readings(stop_sensors, tasks).where(
        F.col("gps_latitude").isNotNull()
        & F.col("gps_longitude").isNotNull()
        & ~((F.col("gps_latitude") == 0) & (F.col("gps_longitude") == 0))
    )
    obs = distinct_stops(stop_visits, EVENT_KEY, tasks).select("opd_date", "event_no", "point_id").join(
        readings.select(
            "opd_date", "event_no", F.col("gps_latitude").alias("obs_lat"), F.col("gps_longitude").alias("obs_lon")
        ),
        ["opd_date", "event_no"],
    )
    pts = network_points.select(
        "point_id", F.col("gps_latitude").alias("plan_lat"), F.col("gps_longitude").alias("plan_lon"), "valid_from", "valid_until"
    )
    rows = valid_time_join(obs, pts, "point_id", "point_id").select(
        "point_id", stop_offset_feet("plan_lat", "plan_lon", "obs_lat", "obs_lon").alias("feet")
    )
    return rows.groupBy("point_id").agg(
        F.count("*").alias("observations"),
        F.avg("feet").alias("mean_offset_feet"),
        F.max("feet").alias("max_offset_feet"),
    )


def apc_imputed_counts(
    stop_visits: DataFrame, stop_sensors: DataFrame, trips: DataFrame, network_names: DataFrame
) -> DataFrame:
    """Retired counter-plausibility rule, opt-in: impute boardings of implausible trips.

    A trip qualifies when it has passenger miles > 0 and some boardings or
    alightings, or when it has no boardings at all.  Stops of trips that do
    not qualify take the rounded average of the qualified stops of the same
    route, point and day (0 when none qualifies).  The agency withdrew the
    rule as inconsistent with federal ridership reporting; it is kept for
    comparison and is not part of the stop extract.
    """
    stops = stops_with_readings(stop_visits, stop_sensors, "meters", how="left")
    svc = trip_rows(trips.where(F.col("trip_role") == "S")).select("opd_date", "event_trip", "line_id")
    stops = stops.join(svc, list(TRIP_KEY))
    # One pass per trip: the next stop that has a reading is the first non-NULL
    # odometer after this row; stops without a reading add no passenger miles.
    trip = trip_window()
    later = trip.orderBy("event_no").rowsBetween(1, Window.unboundedFollowing)
    next_meters = F.first("meters", ignorenulls=True).over(later)
    pm_row = F.when(
        F.col("meters").isNotNull(),
        meters_to_miles(next_meters - F.col("meters"), 4) * F.col("load").cast("decimal(20,0)"),
    )
    with_pm = stops.withColumn("pm_row", pm_row)
    pm = F.sum("pm_row").over(trip)
    b_sum, a_sum = F.sum("psngr_in").over(trip), F.sum("psngr_out").over(trip)
    qualified = F.when(((pm > 0) & ((a_sum > 0) | (b_sum > 0))) | (b_sum == 0), F.lit(1)).otherwise(F.lit(0))
    q = with_pm.withColumn("qualified", qualified).drop("pm_row", "meters")
    rows = valid_time_join(q, line_versions(network_names), "line_id", "line_id")
    # One route's stops at one point on one day are few, so they are summed where
    # they lie: the stops are dealt out once more, to as many tasks as before.
    group = ["opd_date", "route", "point_id"]
    rows = rows.dropna(subset=group).repartition(tasks_for(stop_visits), *group)
    same_day = Window.partitionBy(*group)
    rows = rows.withColumns({
        "q_sum": F.sum("qualified").over(same_day),
        "in_q": F.sum(F.col("psngr_in") * F.col("qualified")).over(same_day),
        "out_q": F.sum(F.col("psngr_out") * F.col("qualified")).over(same_day),
    })
    q_sum = F.col("q_sum")

    def impute(c: str) -> Column:
        weighted = F.col("in_q" if c == "psngr_in" else "out_q")
        avg = weighted.cast("decimal(20,0)") / q_sum.cast("decimal(20,0)")
        return (
            F.when(F.col("qualified") == 1, F.col(c))
            .when(q_sum == 0, F.lit(0).cast("long"))
            .otherwise(F.round(avg, 0).cast("long"))
        )

    return rows.select(
        "opd_date",
        "route",
        "event_no",
        "point_id",
        F.col("qualified").cast("int").alias("qualified"),
        impute("psngr_in").alias("ons"),
        impute("psngr_out").alias("offs"),
    )


def trip_pattern_mismatch(stop_visits: DataFrame, trips: DataFrame) -> DataFrame:
    """Trips whose scheduled pattern length differs from the sum of their logged stops' scheduled metres.

    Pattern distances in the stop extract are measured from the pattern
    length, so a mismatch (missing stops, a wrong pattern) shifts every
    distance of the trip.  A NULL pattern length is reported as a mismatch.
    """
    per_trip = distinct_stops(stop_visits).groupBy(*TRIP_KEY).agg(
        F.count("*").alias("stops"), F.sum("nom_meters").alias("stop_meters")
    )
    rows = trip_rows(trips).select("opd_date", "event_trip", "nom_meter_pattern").join(per_trip, list(TRIP_KEY))
    return rows.where(~F.col("nom_meter_pattern").eqNullSafe(F.col("stop_meters"))).select(
        "opd_date",
        F.col("event_trip").alias("event_no"),
        "nom_meter_pattern",
        "stop_meters",
        "stops",
        (F.col("nom_meter_pattern") - F.col("stop_meters")).alias("difference"),
    )
