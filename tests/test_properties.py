"""Properties: CSV splitting agrees with Python's csv module; results ignore partition counts."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from busyard.jobs import payroll, stops
from busyard.operators.fuel import csv_fields

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"é1\t')), max_size=8)


def to_line(fields: list[str]) -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(fields)
    return out.getvalue()


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=40))
def test_csv_fields_match_python_csv(spark, rows):
    lines = [to_line(r) for r in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: list(r.f) for r in df.select("i", csv_fields(F.col("line")).alias("f")).collect()}
    for i, line in enumerate(lines):
        want = next(csv.reader([line])) if line else [""]
        assert got[i] == want, line


def test_results_do_not_depend_on_partition_count(spark, sf001):
    jobs = [stops.stop_headways, stops.apc_imputed_counts, payroll.payroll_time_blocks, stops.vehicle_trip_chain]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(map(tuple, job(spark, sf001).collect()), key=repr) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_trip_mileage_starts_at_zero_and_never_falls(spark, sf001):
    from busyard.jobs.stops import in_service_stop_mileage

    rows = in_service_stop_mileage(spark, sf001).select("opd_date", "event_trip", "event_no", "train_mileage").collect()
    trips: dict = {}
    for r in rows:
        trips.setdefault((r.opd_date, r.event_trip), []).append((r.event_no, r.train_mileage))
    assert trips
    for stops_of_trip in trips.values():
        miles = [m for _, m in sorted(stops_of_trip)]
        assert miles[0] == 0.0
        assert all(a <= b for a, b in zip(miles, miles[1:]))


@settings(max_examples=3, deadline=None)
@given(st.lists(st.datetimes(min_value=__import__("datetime").datetime(1990, 1, 1),
                             max_value=__import__("datetime").datetime(2060, 1, 1)), min_size=1, max_size=50))
def test_wall_clock_formatting_matches_python(spark, stamps):
    import datetime as dt

    from busyard.functions.calendar import format_ntz, round_to_second

    df = spark.createDataFrame([(i, t) for i, t in enumerate(stamps)] + [(len(stamps), None)], "i int, t timestamp_ntz")
    got = {r.i: (r.f, r.r) for r in df.select("i", format_ntz("t").alias("f"), round_to_second("t").alias("r")).collect()}
    for i, t in enumerate(stamps):
        # Skipped wall times of the session zone would shift in createDataFrame; the session zone is UTC here.
        rounded = (t + dt.timedelta(microseconds=500000)).replace(microsecond=0)
        assert got[i] == (t.strftime("%Y-%m-%d %H:%M:%S"), rounded)
    assert got[len(stamps)] == (None, None)
