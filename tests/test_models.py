"""Learning jobs meet their accuracy bars on held-out days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from busyard.jobs import models as model_jobs
from busyard.operators import models
from busyard.sources.tables import Tables


def test_arrival_delay_beats_median_baseline_by_half(spark, sf001):
    t = Tables(spark, sf001)
    split = dt.date(2024, 2, 17)
    pred = model_jobs.arrival_delay_model(spark, sf001, split_date=split)
    feats = models.delay_features(t.stop_visits)
    train = feats.where(F.col("opd_date") < F.lit(split))
    test = feats.where(F.col("opd_date") >= F.lit(split))
    median = train.agg(F.percentile_approx("delay", 0.5, 100000)).first()[0]
    joined = test.join(pred, ["event_no", "opd_date"])
    assert joined.count() == test.count() == pred.count()
    mae = joined.agg(F.avg(F.abs(F.col("delay") - F.col("predicted_delay")))).first()[0]
    base = test.agg(F.avg(F.abs(F.col("delay") - F.lit(median)))).first()[0]
    assert mae <= 0.5 * base


def test_ridership_forecast_beats_seasonal_naive(spark, sf001):
    t = Tables(spark, sf001)
    first, last = dt.date(2024, 3, 3), dt.date(2024, 3, 16)
    fc = model_jobs.ridership_forecast(spark, sf001, first, last)
    actual = models.daily_line_boardings(t.stop_visits, t.trips)
    train = actual.where(F.col("opd_date") < F.lit(first))
    lines = [r.line_id for r in train.select("line_id").distinct().collect()]
    rows = fc.collect()
    assert len(rows) == 14 * len(lines)
    act = {(r.opd_date, r.line_id): r.boardings for r in actual.collect()}
    hist = sorted((d, l, b) for (d, l), b in act.items() if d < first)
    err = base_err = 0.0
    for r in rows:
        truth = act.get((r.opd_date, r.line_id), 0)
        same_dow = [b for d, l, b in hist if l == r.line_id and d.weekday() == r.opd_date.weekday()]
        base = same_dow[-1] if same_dow else 0
        err += abs(r.forecast - truth)
        base_err += abs(base - truth)
    assert err <= base_err
