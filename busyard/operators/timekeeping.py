"""Maintenance timekeeping: clock punches, work-order labor, payroll days.

Day ownership.  Payroll day D owns a punch whose clock-in lies in
[D 00:00, D+1 00:00], or, without a clock-in, whose clock-out lies in
[D 08:00, D+1 08:00]; both ends are inclusive, so a clock-in at exactly
midnight belongs to two days (``half_open=True`` gives it to one).
Instead of scanning a calendar, each punch computes the (at most two) days
that own it and is exploded to them, so any range of days is one job and a
range equals the union of its single days.

Interval joins.  Labor is matched to shifts of the same employee.  Joining
on the employee alone would compare every shift with the employee's whole
history (and one busy employee could hold a third of all rows), so shifts
are exploded to the calendar days they span and the join key is
(employee, day of the labor's date); the interval test is a residual filter.
Overlapping labor lines and covered shift time go one step finer and work
per (employee, clock hour).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busyard.functions.calendar import day_start, iso_local, shift_time
from busyard.functions.text import mode_label, split_department

#: Length of a shift assumed when a clock-in or clock-out is missing.  The
#: source system adds 8.5 hours through an integer-hour function, so the
#: effective shift is 8 hours.
SHIFT_HOURS = 8
#: Company code of the agency's own fleet, and the cost center its work at the
#: main garage is charged to.
OWN_FLEET_COMPANY, OWN_FLEET_MAIN_COST_CENTER = "99", "247"
MAIN_GARAGE = "MAIN1"


def micros_between(start: Column | str, end: Column | str) -> Column:
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e)


def _in_range(day: Column, start, end) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (day >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (day <= F.lit(end).cast("date"))
    return cond


def _owning_days(anchor: Column, half_open: bool = False) -> Column:
    """Days D with anchor in [D, D+1 day]: the anchor's date, and the day before when it is exactly midnight.

    With ``half_open`` the window is [D, D+1 day) and only the anchor's date owns it.
    """
    d = F.to_date(anchor)
    if half_open:
        return F.array(d)
    return F.array(d, F.when(anchor == day_start(d), F.date_sub(d, 1)))


def shift_day_assignment(
    punches: DataFrame, start=None, end=None, shift_hours: float = SHIFT_HOURS, half_open: bool = False
) -> DataFrame:
    """Punches assigned to payroll days, missing ends completed with a fixed-length shift.

    Returns work_date, emp_empl_no, shift_in, shift_out, missed_clockin and
    missed_clockout (0/1).  Rows with neither time belong to no day.  By
    default the day bounds are inclusive at both ends, as the payroll
    source computes them, so a clock-in at exactly midnight belongs to two
    days; ``half_open=True`` gives it to the later day only.
    """
    cin, cout = F.col("datetime_in"), F.col("datetime_out")
    # A range around the days that the scan can apply; the exact test follows.
    near = lambda time: _in_range(time, start, None if end is None else F.date_add(F.lit(end).cast("date"), 2 + int(shift_hours // 24)))
    punches = punches.where(near(cin) | (cin.isNull() & near(cout)))
    days = (
        F.when(cin.isNotNull(), _owning_days(cin, half_open))
        .when(cout.isNotNull(), _owning_days(shift_time(cout, hours=-shift_hours), half_open))
        .otherwise(F.array().cast("array<date>"))
    )
    exploded = punches.select("*", F.explode(days).alias("work_date")).where(F.col("work_date").isNotNull())
    exploded = exploded.where(_in_range(F.col("work_date"), start, end))
    return exploded.select(
        "work_date",
        "emp_empl_no",
        F.coalesce(cin, shift_time(cout, hours=-shift_hours)).alias("shift_in"),
        F.coalesce(cout, shift_time(cin, hours=shift_hours)).alias("shift_out"),
        cin.isNull().cast("int").alias("missed_clockin"),
        cout.isNull().cast("int").alias("missed_clockout"),
    )


def missed_punch_report(punches: DataFrame, start=None, end=None) -> DataFrame:
    """Per employee and payroll day: owned punches and how many lacked a clock-in or clock-out."""
    return shift_day_assignment(punches, start, end).groupBy("work_date", "emp_empl_no").agg(
        F.count("*").alias("punches"),
        F.sum("missed_clockin").cast("long").alias("missed_clockin"),
        F.sum("missed_clockout").cast("long").alias("missed_clockout"),
    )


def punches_without_times(punches: DataFrame) -> DataFrame:
    """Count of punch rows with neither clock-in nor clock-out (owned by no day), per employee."""
    return (
        punches.where(F.col("datetime_in").isNull() & F.col("datetime_out").isNull())
        .groupBy("emp_empl_no")
        .agg(F.count("*").alias("punches_without_times"))
    )


def shift_boundary_blocks(shifts: DataFrame, employees: DataFrame) -> DataFrame:
    """First clock-in and last clock-out per employee and day with the home mode and cost center.

    Employees missing from the employee table get no row (inner join).
    """
    span = shifts.groupBy("work_date", "emp_empl_no").agg(
        F.min("shift_in").alias("first_in"), F.max("shift_out").alias("last_out")
    )
    mode, cost_center = split_department(F.col("dept_dept_code"))
    return span.join(employees.select("emp_empl_no", "dept_dept_code"), "emp_empl_no").select(
        "work_date", "emp_empl_no", "first_in", "last_out", mode.alias("mode"), cost_center.alias("cost_center")
    )


def shift_days(shifts: DataFrame) -> DataFrame:
    """Each shift repeated for every calendar day its [shift_in, shift_out] touches (column ``bucket``)."""
    span = F.when(
        F.col("shift_in") <= F.col("shift_out"),
        F.sequence(F.to_date("shift_in"), F.to_date("shift_out")),
    ).otherwise(F.array().cast("array<date>"))
    return shifts.select("*", F.explode(span).alias("bucket"))


def labor_near(labor: DataFrame, shifts: DataFrame) -> DataFrame:
    """Labor dated within the span of all ``shifts``, so that a scan skips the rest of the history."""
    span = shifts.agg(F.min("shift_in").alias("first"), F.max("shift_out").alias("last")).first()
    if span["first"] is None:
        return labor.limit(0)
    return labor.where(F.col("lab_date").between(span["first"], span["last"]))


def labor_within_shifts(shifts: DataFrame, labor: DataFrame) -> DataFrame:
    """Each payroll day's shifts matched to the labor lines recorded inside them.

    Conditions: same employee, shift_in <= lab_date <= shift_out, labor start
    and end both at or after the payroll day's midnight (open labor never
    matches).  Labor is not clipped to the shift; repeated rows multiply.
    """
    sd = shift_days(shifts.select("work_date", "emp_empl_no", "shift_in", "shift_out"))
    lab = labor.withColumn("bucket", F.to_date("lab_date"))
    midnight = day_start(F.col("work_date"))
    cond = (
        (sd["emp_empl_no"] == lab["emp_empl_no"])
        & (sd["bucket"] == lab["bucket"])
        & lab["lab_date"].between(sd["shift_in"], sd["shift_out"])
        & (lab["lab_start_datetime"] >= midnight)
        & (lab["lab_end_datetime"] >= midnight)
    )
    return sd.join(lab, cond).select(
        sd["work_date"], sd["emp_empl_no"], "shift_in", "shift_out", *[lab[c] for c in labor.columns if c != "emp_empl_no"]
    )


def allocate_labor_cost(labor: DataFrame, equipment: DataFrame, employees: DataFrame) -> DataFrame:
    """Mode and cost center of each labor line (appends ``mode``, ``cost_center``, ``mode_label``).

    Indirect work (flag ``Y``) is charged to the employee's department: mode
    = its first two characters, cost center = its last three.  Direct work
    is charged to the equipment's company; at the main garage the own fleet
    goes to a fixed cost center and other companies to the task's benchmark
    code; elsewhere (or with no company) to the equipment's tax code.
    """
    eq = equipment.select(
        F.col("eq_equip_no").alias("__eq"), F.col("cpy_company_code").alias("__company"), F.col("tax_tax_code").alias("__tax")
    )
    emp = employees.select(F.col("emp_empl_no").alias("__emp"), F.col("dept_dept_code").alias("__dept"))
    rows = labor.join(eq, labor["eq_equip_no"] == eq["__eq"], "left").join(
        emp, labor["emp_empl_no"] == emp["__emp"], "left"
    )
    dept_mode, dept_cc = split_department(F.col("__dept"))
    indirect = F.coalesce(F.col("indirect_flag") == "Y", F.lit(False))
    at_main = F.coalesce(F.col("loc_work_order_loc") == MAIN_GARAGE, F.lit(False))
    company = F.col("__company")
    mode = F.when(indirect, dept_mode).otherwise(company)
    cost_center = (
        F.when(indirect, dept_cc)
        .when(at_main & (company == OWN_FLEET_COMPANY), F.lit(OWN_FLEET_MAIN_COST_CENTER))
        .when(at_main & company.isNotNull() & (company != OWN_FLEET_COMPANY), F.col("benchmark_task_code"))
        .otherwise(F.col("__tax"))
    )
    return rows.select(*labor.columns, mode.alias("mode"), cost_center.alias("cost_center")).withColumn(
        "mode_label", mode_label("mode")
    )


def labor_hours_by_cost_center(labor: DataFrame, equipment: DataFrame, employees: DataFrame) -> DataFrame:
    """Daily labor hours and lines per mode label and cost center (closed, non-negative lines)."""
    closed = labor.distinct().where(
        F.col("lab_end_datetime").isNotNull() & (F.col("lab_end_datetime") >= F.col("lab_start_datetime"))
    )
    rows = allocate_labor_cost(closed, equipment, employees)
    return rows.groupBy(F.to_date("lab_start_datetime").alias("day"), "mode_label", "cost_center").agg(
        F.count("*").alias("lines"),
        (F.sum(micros_between("lab_start_datetime", "lab_end_datetime")) / F.lit(3.6e9)).alias("hours"),
    )


def split_at_week_start(blocks: DataFrame, start: str, end: str, weekday: int = 1) -> DataFrame:
    """Split blocks that end on the week's first day and start on another day of the month.

    ``weekday`` uses Spark's ``dayofweek`` numbering (1 = Sunday).  A crossing
    block becomes (start, midnight) and (midnight, end) at the midnight
    starting the end's date; other midnights are not split.  One ``explode``
    replaces a union of three branches.
    """
    s, e = F.col(start), F.col(end)
    crosses = (F.dayofmonth(s) != F.dayofmonth(e)) & (F.dayofweek(e) == weekday)
    midnight = day_start(e)
    parts = F.when(
        crosses,
        F.array(F.struct(s.alias("a"), midnight.alias("b")), F.struct(midnight.alias("a"), e.alias("b"))),
    ).otherwise(F.array(F.struct(s.alias("a"), e.alias("b"))))
    rest = [c for c in blocks.columns if c not in (start, end)]
    return blocks.select(*rest, F.explode(parts).alias("__p")).select(
        *rest, F.col("__p.a").alias(start), F.col("__p.b").alias(end)
    )


def labor_week_split(labor: DataFrame) -> DataFrame:
    """Closed labor split at Sunday midnight so each part falls in its payroll week (distinct parts)."""
    closed = labor.where(F.col("lab_start_datetime").isNotNull() & F.col("lab_end_datetime").isNotNull()).select(
        "emp_empl_no",
        F.col("lab_start_datetime").alias("block_start"),
        F.col("lab_end_datetime").alias("block_end"),
        "task_task_code",
    )
    return split_at_week_start(closed, "block_start", "block_end").select(
        "emp_empl_no", "block_start", "block_end", "task_task_code"
    ).distinct()


def punch_intervals(punches: DataFrame, shift_hours: float = SHIFT_HOURS) -> DataFrame:
    """[in, out] of every punch with a missing end completed; rows with neither time give none."""
    cin, cout = F.col("datetime_in"), F.col("datetime_out")
    return punches.where(cin.isNotNull() | cout.isNotNull()).select(
        "emp_empl_no",
        F.coalesce(cin, shift_time(cout, hours=-shift_hours)).alias("shift_in"),
        F.coalesce(cout, shift_time(cin, hours=shift_hours)).alias("shift_out"),
    )


def labor_outside_shifts(punches: DataFrame, labor: DataFrame) -> DataFrame:
    """Labor lines no punch of the same employee covers (``no_shift``), plus open lines (``open``)."""
    cols = ["emp_empl_no", "lab_date", "lab_start_datetime", "lab_end_datetime", "task_task_code"]
    sd = shift_days(punch_intervals(punches))
    closed = labor.where(F.col("lab_end_datetime").isNotNull()).select(*cols).withColumn("bucket", F.to_date("lab_date"))
    cond = (
        (closed["emp_empl_no"] == sd["emp_empl_no"])
        & (closed["bucket"] == sd["bucket"])
        & closed["lab_date"].between(sd["shift_in"], sd["shift_out"])
    )
    uncovered = closed.join(sd, cond, "left_anti").select(*cols, F.lit("no_shift").alias("reason"))
    open_lines = labor.where(F.col("lab_end_datetime").isNull()).select(*cols, F.lit("open").alias("reason"))
    return uncovered.unionByName(open_lines)


def hour_start(ts: Column) -> Column:
    """Wall-clock timestamp truncated to the hour (built from its fields, no time zone involved)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def interval_hours(start: Column, end: Column) -> Column:
    """Clock hours touched by an interval, in either direction (array of hour starts)."""
    return F.sequence(hour_start(F.least(start, end)), hour_start(F.greatest(start, end)), F.expr("INTERVAL 1 HOUR"))


def overlapping_labor_entries(labor: DataFrame) -> DataFrame:
    """Pairs of one employee's closed labor lines whose intervals overlap (touching ones do not).

    Lines are bucketed by the clock hours they touch and joined on
    (employee, hour), so even an employee with a huge share of all lines
    only compares lines active in the same hour; a pair is kept only in the
    bucket of the later start, so it is emitted once, and only overlapping
    pairs are produced.
    """
    closed = labor.distinct().where(
        F.col("lab_start_datetime").isNotNull() & F.col("lab_end_datetime").isNotNull()
    )
    others = [c for c in labor.columns if c not in ("emp_empl_no", "lab_start_datetime", "lab_end_datetime")]
    keyed = closed.select(
        "emp_empl_no",
        F.col("lab_start_datetime").alias("s"),
        F.col("lab_end_datetime").alias("e"),
        F.struct("lab_start_datetime", "lab_end_datetime", *others).alias("k"),
        F.explode(interval_hours(F.col("lab_start_datetime"), F.col("lab_end_datetime"))).alias("hour"),
    )
    a, b = keyed.alias("a"), keyed.alias("b")
    cond = (
        (F.col("a.emp_empl_no") == F.col("b.emp_empl_no"))
        & (F.col("a.hour") == F.col("b.hour"))
        & (F.col("a.k") < F.col("b.k"))
        & (F.col("a.s") < F.col("b.e"))
        & (F.col("b.s") < F.col("a.e"))
        & (F.col("a.hour") == hour_start(F.greatest("a.s", "b.s")))
    )
    pairs = a.join(b, cond)
    return pairs.select(
        F.col("a.emp_empl_no").alias("emp_empl_no"),
        F.col("a.s").alias("first_start"),
        F.col("a.e").alias("first_end"),
        F.col("b.s").alias("second_start"),
        F.col("b.e").alias("second_end"),
        F.floor(micros_between(F.greatest("a.s", "b.s"), F.least("a.e", "b.e")) / 1_000_000).cast("long").alias(
            "overlap_seconds"
        ),
    )


def unlabored_shift_time(shifts: DataFrame, labor: DataFrame) -> DataFrame:
    """Minutes of each employee's payroll day (first clock-in to last clock-out) not covered by matched labor.

    Covered time is the length of the union of matched labor intervals
    clipped to the span.  The clipped intervals are cut at clock hours; in
    each (day, employee, hour) piece, after sorting by start, an interval
    adds only the part beyond the furthest end seen so far.  Cutting by hour
    keeps every window partition small even for an employee with a huge
    number of lines in one day.
    """
    span = shifts.groupBy("work_date", "emp_empl_no").agg(F.min("shift_in").alias("lo"), F.max("shift_out").alias("hi"))
    matched = labor_within_shifts(shifts, labor).select(
        "work_date", "emp_empl_no", "lab_start_datetime", "lab_end_datetime"
    ).distinct()
    clipped = matched.join(span, ["work_date", "emp_empl_no"]).select(
        "work_date",
        "emp_empl_no",
        F.greatest("lab_start_datetime", "lo").alias("cs"),
        F.least("lab_end_datetime", "hi").alias("ce"),
    ).where(F.col("ce") > F.col("cs"))
    pieces = clipped.select(
        "work_date", "emp_empl_no", "cs", "ce", F.explode(interval_hours(F.col("cs"), F.col("ce"))).alias("hour")
    ).select(
        "work_date",
        "emp_empl_no",
        "hour",
        F.greatest("cs", "hour").alias("ps"),
        F.least("ce", F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("pe"),
    ).where(F.col("pe") > F.col("ps"))
    w = Window.partitionBy("work_date", "emp_empl_no", "hour").orderBy("ps", "pe").rowsBetween(
        Window.unboundedPreceding, -1
    )
    reach = F.max("pe").over(w)
    gained = F.greatest(F.lit(0), micros_between(F.greatest(F.col("ps"), F.coalesce(reach, F.col("ps"))), F.col("pe")))
    covered = pieces.select("work_date", "emp_empl_no", gained.alias("g")).groupBy("work_date", "emp_empl_no").agg(
        F.sum("g").alias("covered")
    )
    out = span.join(covered, ["work_date", "emp_empl_no"], "left")
    span_min = micros_between("lo", "hi") / F.lit(6e7)
    covered_min = F.coalesce(F.col("covered"), F.lit(0)) / F.lit(6e7)
    return out.select(
        "work_date",
        "emp_empl_no",
        span_min.alias("span_minutes"),
        covered_min.alias("covered_minutes"),
        (span_min - covered_min).alias("unlabored_minutes"),
    )


def punch_time_offsets(punches: DataFrame, zone: str = "America/Los_Angeles") -> DataFrame:
    """Every punch time as ISO 8601 text with the zone's offset, one row per employee and time."""
    times = punches.select("emp_empl_no", F.explode(F.array("datetime_in", "datetime_out")).alias("wall_time"))
    return times.where(F.col("wall_time").isNotNull()).distinct().select(
        "emp_empl_no", "wall_time", iso_local("wall_time", zone).alias("iso_local")
    )
