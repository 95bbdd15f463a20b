"""Learning jobs over the stop history.

Without explicit dates the split follows the history: the delay model
trains on the first 80% of the service days and predicts the rest; the
forecast covers the final ``horizon_days`` days and trains on everything
before them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busyard.operators import models
from busyard.sources.tables import Tables


def _day_span(df: DataFrame) -> tuple[dt.date, dt.date]:
    row = df.agg(F.min("opd_date"), F.max("opd_date")).first()
    return row[0], row[1]


def arrival_delay_model(spark: SparkSession, tables_dir: str, split_date=None, train_share: float = 0.8) -> DataFrame:
    t = Tables(spark, tables_dir)
    if split_date is None:
        lo, hi = _day_span(t.stop_visits)
        split_date = lo + dt.timedelta(days=int(train_share * (hi - lo).days))
    return models.arrival_delay_model(t.stop_visits, split_date)


def ridership_forecast(spark: SparkSession, tables_dir: str, first_day=None, last_day=None, horizon_days: int = 14) -> DataFrame:
    t = Tables(spark, tables_dir)
    if first_day is None or last_day is None:
        _, hi = _day_span(t.stop_visits)
        last_day = last_day or hi
        first_day = first_day or (last_day - dt.timedelta(days=horizon_days - 1))
    return models.ridership_forecast(t.stop_visits, t.trips, first_day, last_day)
