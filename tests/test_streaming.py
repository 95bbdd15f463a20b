"""Streaming jobs: batching, restarts and replays do not change the final tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from busyard.schemas import FUEL_TICKET_LINES, STOP_SENSORS, STOP_VISITS
from busyard.streaming import boardings
from busyard.streaming import fuel_stream
from busyard.streaming.fuel_stream import file_lines


def split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files, each a separate stream input, in a shuffled order."""
    df.withColumn("__p", (F.xxhash64(*df.columns) % parts + parts) % parts).repartition(parts, "__p").drop(
        "__p"
    ).write.mode("overwrite").parquet(folder)


def test_boardings_stream_restart_and_repeats_match_batch(spark, sf001, scratch):
    visits = spark.read.schema(STOP_VISITS).parquet(f"{sf001}/stop_visits.parquet")
    # Repeat a slice of the events in a later file so an event arrives twice.
    again = visits.where(F.col("event_no") % 7 == 0)
    split_into_files(spark, visits, f"{scratch}/in", 4)
    out, ck = f"{scratch}/table", f"{scratch}/ck"
    boardings.run_stop_boardings_stream(spark, f"{scratch}/in", out, ck, files_per_batch=1)
    again.write.mode("append").parquet(f"{scratch}/in")
    boardings.run_stop_boardings_stream(spark, f"{scratch}/in", out, ck, files_per_batch=1)
    got = sorted(map(tuple, boardings.read_boardings(spark, out).collect()))
    want = sorted(
        map(
            tuple,
            visits.dropDuplicates(["event_no"]).groupBy("opd_date", "point_id").agg(
                F.count("*").alias("events"), F.sum("psngr_in").alias("boardings"), F.sum("psngr_out").alias("alightings")
            ).collect(),
        )
    )
    assert got == want


def test_file_lines_keep_order_and_blank_lines(spark):
    # Made-up pump export for the test.
    text = "Preamble, with commas\nRIH,Vehicle Number,Odometer,Total Fuel,Date\r\n101,2001,5,1.5,1/5/2024 1:00 PM\n\n"
    df = spark.createDataFrame([("f.csv", None, text)], "file_name string, landed_at timestamp_ntz, value string")
    rows = file_lines(df).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [1, 2, 3, 4, 5]
    assert rows[1].line == "RIH,Vehicle Number,Odometer,Total Fuel,Date"
    assert rows[3].line == "" and rows[4].line == ""


def test_payroll_range_equals_union_of_days(spark, sf001):
    import datetime as dt

    from busyard.jobs.payroll import payroll_time_blocks

    days = [dt.date(2024, 1, 5), dt.date(2024, 1, 6), dt.date(2024, 1, 7)]
    whole = sorted(map(tuple, payroll_time_blocks(spark, sf001, days[0], days[-1]).collect()), key=repr)
    parts = []
    for d in days:
        parts += list(map(tuple, payroll_time_blocks(spark, sf001, d, d).collect()))
    assert whole == sorted(parts, key=repr)


def test_payroll_backfill_rerun_replaces_only_its_day(spark, sf001, scratch):
    import datetime as dt

    from busyard.jobs.payroll import payroll_blocks_backfill

    path = f"{scratch}/blocks"
    first = payroll_blocks_backfill(spark, sf001, dt.date(2024, 1, 5), dt.date(2024, 1, 7), out_path=path)
    before = sorted(map(tuple, first.collect()), key=repr)
    again = payroll_blocks_backfill(spark, sf001, dt.date(2024, 1, 6), dt.date(2024, 1, 6), out_path=path)
    after = sorted(map(tuple, again.collect()), key=repr)
    assert after == before


def test_fuel_stream_takes_first_copies_also_after_a_restart(spark, sf001, scratch):
    from busyard.jobs.fuel import fuel_ticket_cleaning
    from busyard.sources.tables import Tables

    lines = spark.read.schema(FUEL_TICKET_LINES).parquet(f"{sf001}/fuel_ticket_lines.parquet")
    cut = lines.agg(F.percentile_approx(F.unix_micros(F.col("landed_at").cast("timestamp")), 0.5)).first()[0]
    early = F.unix_micros(F.col("landed_at").cast("timestamp")) <= cut
    for part in (early, ~early):
        lines.where(part).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = fuel_stream.landed_lines(spark, f"{scratch}/in")
        fuel_stream.run_fuel_ticket_stream(stream, Tables(spark, sf001).equipment, f"{scratch}/out", f"{scratch}/ck")
    got = fuel_stream.read_stream_tickets(spark, f"{scratch}/out")
    want = fuel_ticket_cleaning(spark, sf001).select(got.columns)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_growing_log_is_collected_page_by_page(spark, scratch):
    """Made-up log entries; every page notes its readings, so a second one would show."""
    import datetime as dt
    import json
    from pathlib import Path

    from busyard.schemas import VIDEO_EVENT_LOG
    from busyard.sources.paged_json import PagedJsonStreamReader, stream_paged_json
    from busyard.streaming.event_log import collect_event_log, read_event_log

    at = lambda minute: dt.datetime(2024, 1, 1, 0, minute, 0, 250)
    entry = lambda i, minute, note: (i, "Ünit 7 ", 1700000000 + i, None, note, at(minute))
    first = [entry(i, 1, "old") for i in range(7)]
    later = [entry(2, 9, None), entry(3, 0, "older"), entry(2, 9, None), entry(8, 9, "new"), entry(2_000_001, 9, " <&> ")]

    def land(items):
        for start in range(0, len(items), 3):
            page = Path(scratch, "pages", f"startIndex={start}")
            page.mkdir(parents=True, exist_ok=True)
            rows = [{k: v.isoformat() if k == "fetched_at" else v for k, v in zip(VIDEO_EVENT_LOG.fieldNames(), row)} for row in items[start:start + 3]]
            (page / "body").write_text(json.dumps({"results": rows}))

    reader = PagedJsonStreamReader(VIDEO_EVENT_LOG, {"endpoint": f"{scratch}/pages", "page_size": "3"})
    offsets = [reader.initialOffset()]
    for items in (first, first + later, first + later):
        land(items)
        offsets.append(reader.latestOffset())
        collect_event_log(stream_paged_json(spark, f"{scratch}/pages", VIDEO_EVENT_LOG, 3), f"{scratch}/table", f"{scratch}/ck")
    asked = [[(p.start_index, p.skip, p.until) for p in reader.partitions(a, b)] for a, b in zip(offsets, offsets[1:])]
    assert asked == [[(0, 0, None), (3, 0, None), (6, 0, 1)], [(6, 1, None), (9, 0, None)], []]
    found = {r.event_log_id: (r.notes, r.first_fetched, r.last_fetched, r.fetches) for r in read_event_log(spark, f"{scratch}/table").collect()}
    assert found == {
        **{i: ("old", at(1), at(1), 1) for i in (0, 1, 4, 5, 6)}, 2: (None, at(1), at(9), 2), 3: ("old", at(0), at(1), 2),
        8: ("new", at(9), at(9), 1), 2_000_001: (" <&> ", at(9), at(9), 1),
    }


def in_folders(spark, tables_dir, folder, *names):
    """The tables as folders of several files each, as large tables come."""
    for name in names:
        spark.read.parquet(f"{tables_dir}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


EXTRACT_TABLES = ["stop_visits", "stop_operators", "stop_sensors", "network_points", "trips", "network_names", "fleet_register"]
