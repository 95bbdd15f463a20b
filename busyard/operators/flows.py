"""Where riders travel, estimated from counts of who boards and who alights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from busyard.operators.stops import TRIP_KEY, distinct_stops, trip_rows, trip_window


def riders_aboard(stops: DataFrame) -> DataFrame:
    """Add ``aboard``, ``alighted`` and ``boarded`` to each stop of a trip.

    Riders alight before others board, and no more alight than are ``aboard``
    when the bus arrives.  Negative counts are 0.  The load after alighting is
    the running sum of changes, lifted by its lowest value so far: that is where
    the counts would have emptied the bus below zero.
    """
    trip = trip_window().orderBy("event_no")
    so_far = trip.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = stops.withColumns({
        "boarded": F.greatest(F.coalesce("psngr_in", F.lit(0)), F.lit(0)),
        "__out": F.greatest(F.coalesce("psngr_out", F.lit(0)), F.lit(0)),
    })
    change = F.lag("boarded", 1, 0).over(trip) - F.col("__out")
    summed = counted.withColumn("__change", change).withColumn("__sum", F.sum("__change").over(so_far))
    after = summed.withColumn("__after", F.col("__sum") - F.least(F.lit(0), F.min("__sum").over(so_far)))
    aboard = F.lag("__after", 1, 0).over(trip) + F.lag("boarded", 1, 0).over(trip)
    return after.withColumn("aboard", aboard).withColumn("alighted", F.col("aboard") - F.col("__after")).drop("__out", "__change", "__sum", "__after")


def origin_destination_flows(stop_visits: DataFrame, trips: DataFrame) -> DataFrame:
    """Estimated riders from each stop point to each other one, per line.

    Those who alight come from all earlier stops, in proportion to how many of
    each are still aboard.  So riders of one origin shrink by the same factor as
    all others at every stop, and a running sum of the factors' logarithms tells
    how many are left.  It starts anew whenever the bus is empty.

    Only the stops of one trip meet each other.  Sums per pair of points combine
    before the shuffle, so a busy line or point loads no single task.
    """
    service = trip_rows(trips.where(F.col("trip_role") == "S")).select(*TRIP_KEY, "line_id")
    columns = [*TRIP_KEY, "event_no", "point_id", "psngr_in", "psngr_out"]
    stops = riders_aboard(distinct_stops(stop_visits.select(columns)).join(service, list(TRIP_KEY)))
    trip = trip_window().orderBy("event_no")
    so_far = trip.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.col("aboard") - F.col("alighted")
    shrunk = stops.withColumns({
        "__emptied": F.sum(F.when((F.col("aboard") > 0) & (left == 0), 1).otherwise(0)).over(so_far),
        "__log_left": F.sum(F.when(left > 0, F.log(left / F.col("aboard"))).otherwise(0.0)).over(so_far),
    })
    origin = F.when(F.col("boarded") > 0, F.struct("point_id", "boarded", "__emptied", "__log_left"))
    riders = shrunk.withColumns({
        "__origins": F.collect_list(origin).over(trip.rowsBetween(Window.unboundedPreceding, -1)),
        "__emptied_before": F.lag("__emptied", 1, 0).over(trip),
        "__log_before": F.lag("__log_left", 1, 0.0).over(trip),
    }).where("alighted > 0")
    pairs = riders.withColumn("__origin", F.explode("__origins")).where("__origin.__emptied = __emptied_before")
    passengers = (
        F.col("__origin.boarded") * F.exp(F.col("__log_before") - F.col("__origin.__log_left")) * F.col("alighted") / F.col("aboard")
    )
    return pairs.groupBy("line_id", F.col("__origin.point_id").alias("from_point"), F.col("point_id").alias("to_point")).agg(
        F.sum(passengers).alias("passengers")
    )
