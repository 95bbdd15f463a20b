"""Transfers between lines: how often a late bus made its riders miss the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busyard.operators.stops import TRIP_KEY, distinct_stops, trip_rows, trip_window


def missed_connections(stop_visits: DataFrame, trips: DataFrame, window: int = 600) -> DataFrame:
    """Connections and missed ones per stop point, arriving line and departing line.

    A connection is the other line's next scheduled bus within ``window``
    seconds after the scheduled arrival.  It is missed if it left before the
    riders' bus came.  Riders arrive at every stop of a trip but the first and
    board at every stop but the last.

    Departures are gathered per point, line and stretch of ``window`` seconds, a
    handful each.  Each stretch also holds the departures of the one after it,
    so an arrival finds its next bus in its own stretch alone, and connections
    are summed where they are found.  A busy point splits by day and time.
    """
    service = trip_rows(trips.where(F.col("trip_role") == "S")).select(*TRIP_KEY, "line_id").distinct()
    columns = [*TRIP_KEY, "event_no", "point_id", "nom_arr_time", "act_arr_time", "act_dep_time"]
    trip = trip_window()
    stops = distinct_stops(stop_visits.select(columns)).join(service, list(TRIP_KEY)).withColumns({
        "first": F.min("event_no").over(trip), "last": F.max("event_no").over(trip), "stretch": F.floor(F.col("nom_arr_time") / window),
    }).where(F.col("nom_arr_time").isNotNull())
    place = ["opd_date", "point_id", "stretch"]
    both = F.explode(F.array("stretch", F.col("stretch") - 1)).alias("stretch")
    leaving = stops.where("event_no < last").select(
        "opd_date", "point_id", both, F.col("line_id").alias("to_line"), F.struct("nom_arr_time", "event_no", "act_dep_time").alias("departure")
    )
    departures = leaving.groupBy(*place, "to_line").agg(F.collect_list("departure").alias("departures"))
    arrivals = stops.where("event_no > first").select(
        *place, F.col("line_id").alias("from_line"), "nom_arr_time", F.col("act_arr_time").alias("came")
    )
    near = arrivals.join(departures, place).where("from_line <> to_line")
    wait = lambda d: d["nom_arr_time"] - F.col("nom_arr_time")
    following = F.array_min(F.filter("departures", lambda d: (wait(d) >= 0) & (wait(d) <= window)))
    chosen = near.select("point_id", "from_line", "to_line", "came", following.alias("next"))
    missed = F.count_if(F.col("next.act_dep_time") < F.col("came"))
    return chosen.where("next is not null").groupBy("point_id", "from_line", "to_line").agg(
        F.count("*").alias("connections"), missed.alias("missed"), (missed / F.count("*")).alias("missed_share")
    )
