"""Learning jobs: arrival-delay prediction and daily ridership forecasts.

Both models are fitted with Spark aggregates over the whole history: the
delay model from the sufficient statistics of a least-squares fit (one
aggregation yields a 3x3 system, solved on the driver), the forecast from
per-line calendar profiles.  Predictions are ordinary DataFrame columns.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busyard.operators.stops import TRIP_KEY, distinct_stops, with_trips


def delay_features(stop_visits: DataFrame) -> DataFrame:
    """Stops with a schedule and an earlier scheduled stop on the trip, with features from earlier stops only.

    ``prev_delay`` is the delay at the closest earlier stop that has a
    scheduled time; ``gap`` is the scheduled time from that stop to this one.
    The stop's own actual times are only used as the target ``delay``.
    """
    s = distinct_stops(stop_visits)
    earlier = Window.partitionBy(*TRIP_KEY).orderBy("event_no").rowsBetween(Window.unboundedPreceding, -1)
    delay = F.col("act_arr_time") - F.col("nom_arr_time")
    s = s.select(
        "opd_date", "event_trip", "event_no", "point_id", "nom_arr_time",
        delay.alias("delay"),
        F.last(F.when(F.col("nom_arr_time").isNotNull(), delay), ignorenulls=True).over(earlier).alias("prev_delay"),
        F.last("nom_arr_time", ignorenulls=True).over(earlier).alias("prev_nom"),
    )
    return s.where(F.col("nom_arr_time").isNotNull() & F.col("prev_nom").isNotNull()).withColumn(
        "gap", F.col("nom_arr_time") - F.col("prev_nom")
    )


def fit_delay_model(train: DataFrame, ridge: float = 1e-6) -> list[float]:
    """Least-squares coefficients of delay ~ 1 + prev_delay + gap (one aggregation)."""
    x = [F.lit(1.0), F.col("prev_delay").cast("double"), F.col("gap").cast("double")]
    y = F.col("delay").cast("double")
    sums = [F.sum(a * b) for i, a in enumerate(x) for b in x[i:]] + [F.sum(a * y) for a in x]
    row = train.agg(*sums).first()
    k = len(x)
    xtx = np.zeros((k, k))
    pos = 0
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[pos] or 0.0
            pos += 1
    xty = np.array([row[pos + i] or 0.0 for i in range(k)])
    return list(np.linalg.solve(xtx + ridge * np.eye(k), xty))


def arrival_delay_model(stop_visits: DataFrame, split_date) -> DataFrame:
    """Predicted arrival delay (seconds) of every stop on or after ``split_date``, trained on earlier days."""
    feats = delay_features(stop_visits)
    coef = fit_delay_model(feats.where(F.col("opd_date") < F.lit(split_date).cast("date")))
    test = feats.where(F.col("opd_date") >= F.lit(split_date).cast("date"))
    pred = F.lit(coef[0]) + F.lit(coef[1]) * F.col("prev_delay") + F.lit(coef[2]) * F.col("gap")
    return test.select("event_no", "opd_date", pred.cast("double").alias("predicted_delay"))


def daily_line_boardings(stop_visits: DataFrame, trips: DataFrame) -> DataFrame:
    """Boardings per (opd_date, line_id) over distinct stop events of service trips."""
    rows = with_trips(distinct_stops(stop_visits), trips.where(F.col("trip_role") == "S"))
    return rows.groupBy("opd_date", "line_id").agg(F.sum("psngr_in").alias("boardings"))


def service_calendar(trips: DataFrame, days: DataFrame) -> DataFrame:
    """Day type of each date: the trips' day type when the date has trips, else from the weekday."""
    known = trips.groupBy("opd_date").agg(F.max("daytype_name").alias("known"))
    dow = F.dayofweek("opd_date")
    fallback = F.when(dow == 7, "Saturday").when(dow == 1, "Sun / Hol").otherwise("Weekday")
    return days.join(known, "opd_date", "left").select(
        "opd_date", F.coalesce("known", fallback).alias("daytype"), dow.alias("dow")
    )


def ridership_forecast(
    stop_visits: DataFrame, trips: DataFrame, first_forecast_day, last_forecast_day, half_life_days: float = 21
) -> DataFrame:
    """Forecast daily boardings per line for [first_forecast_day, last_forecast_day].

    Profile: the weighted mean of all the line's training days of the same
    day type (weekdays also matched on weekday), where a day counts half as
    much as one ``half_life_days`` later, falling back to the plain mean of
    its training days of that day type, then to 0.  Holidays on
    weekdays are recognised through the trips' day type, so they borrow the
    Sunday profile.  Every line with training data gets one row per
    forecast day (its own date sequence is exploded, no cross join).
    """
    actual = daily_line_boardings(stop_visits, trips)
    first = F.lit(first_forecast_day).cast("date")
    last = F.lit(last_forecast_day).cast("date")
    train = actual.where(F.col("opd_date") < first)
    train_days = trips.where(F.col("opd_date") < first).select("opd_date").distinct()
    history_rows = train.join(service_calendar(trips, train_days), "opd_date")
    key = F.when(F.col("daytype") == "Weekday", F.col("dow")).otherwise(F.lit(0))
    weight = F.pow(F.lit(0.5), F.datediff(first, "opd_date") / F.lit(half_life_days))
    exact = (
        history_rows.where(F.col("boardings").isNotNull())
        .withColumns({"k": key, "weight": weight})
        .groupBy("line_id", "daytype", "k")
        .agg((F.sum(F.col("weight") * F.col("boardings")) / F.nullif(F.sum("weight"), F.lit(0.0))).alias("exact"))
    )
    broad = history_rows.groupBy("line_id", "daytype").agg(F.avg("boardings").alias("broad"))
    line_days = train.select("line_id").distinct().select(
        "line_id", F.explode(F.sequence(first, last)).alias("opd_date")
    )
    calendar = service_calendar(trips, line_days.select("opd_date").distinct())
    targets = line_days.join(calendar, "opd_date").withColumn("k", key)
    out = targets.join(exact, ["line_id", "daytype", "k"], "left").join(broad, ["line_id", "daytype"], "left")
    return out.select(
        "opd_date", "line_id", F.coalesce("exact", "broad", F.lit(0.0)).cast("double").alias("forecast")
    )
