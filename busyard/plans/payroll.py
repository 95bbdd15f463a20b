"""Costed payroll time blocks from clock punches and work-order labor.

For each payroll day and employee the costed day runs from the first
clock-in to the last clock-out.  Labor matched to the day's shifts is
charged to its own mode and cost center; the gaps before the first and
after the last labor line are charged to the employee's home department.

Steps (all keyed by payroll day, so a date range is one job):

1. assign punches to days and complete missing ends (8-hour shifts);
2. match labor inside the shifts, allocate its cost, split it at Sunday
   midnight so each part falls in its payroll week;
3. add the day's two boundary blocks (clock-in with no end, clock-out with
   no start), without duplicates;
4. close the two open ends from the neighbouring block; gaps between labor
   lines stay open;
5. drop empty blocks, pull an end back one minute where it meets the next
   block's start, number the blocks, print times with the zone offset;
6. lay the rows out in the 47-column payroll import format.

Steps 4 and 5 are windows over one employee's day, which holds few blocks
however long the history is, so the blocks are shuffled once for both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busyard.functions.calendar import iso_local, round_to_second, shift_time, shown_time, skipped_time
from busyard.session import checkpoint_root
from busyard.operators.timekeeping import (
    SHIFT_HOURS,
    allocate_labor_cost,
    labor_near,
    labor_within_shifts,
    micros_between,
    shift_boundary_blocks,
    shift_day_assignment,
    split_at_week_start,
)

#: Import layout of the payroll system, in column order.  The Custom
#: Organization and Custom Worktag series are numbered 03-10 and 01-15.
PAYROLL_COLUMNS = (
    ["Spreadsheet Key", "Employee", "Time Block Reference ID", "Worker Time Block", "Delete Time Block",
     "Time Entry Code", "Project", "Project Task", "Date", "Quantity", "In Date Time", "Out Date Time",
     "Out Reason", "Position", "Do Not Bill", "Project Role", "Override Rate", "Allocation Pool",
     "Appropriation", "Business Unit", "Cost Center", "mode", "NTD_Tag"]
    + [f"Custom Organization {i:02d}" for i in range(3, 11)]
    + [f"Custom Worktag {i:02d}" for i in range(1, 16)]
    + ["Fund"]
)
TIME_ENTRY_CODE = "Worked_Time_In_and_Out"
OUT_REASON = "Out"
FUND = "FUND100"

BLOCK_KEY = ["work_date", "emp_empl_no"]


def costed_blocks(
    punches: DataFrame,
    labor: DataFrame,
    equipment: DataFrame,
    employees: DataFrame,
    start=None,
    end=None,
    shift_hours: float = SHIFT_HOURS,
    week_start: int = 1,
) -> DataFrame:
    """Time blocks (work_date, emp_empl_no, block_in, block_out, mode, cost_center) before layout."""
    shifts = shift_day_assignment(punches, start, end, shift_hours)
    if start is not None or end is not None:
        labor = labor_near(labor, shifts)
    matched = labor_within_shifts(shifts, labor)
    costed = allocate_labor_cost(matched, equipment, employees).select(
        *BLOCK_KEY,
        F.col("lab_start_datetime").alias("block_in"),
        F.col("lab_end_datetime").alias("block_out"),
        "mode",
        "cost_center",
    )
    labor_blocks = split_at_week_start(costed, "block_in", "block_out", week_start).distinct()
    bounds = shift_boundary_blocks(shifts, employees)
    ends = F.explode(F.array(
        F.struct(F.col("first_in").alias("block_in"), F.lit(None).cast("timestamp_ntz").alias("block_out")),
        F.struct(F.lit(None).cast("timestamp_ntz").alias("block_in"), F.col("last_out").alias("block_out")),
    ))
    open_blocks = bounds.select(*BLOCK_KEY, "mode", "cost_center", ends.alias("end")).select(*BLOCK_KEY, "end.*", "mode", "cost_center")
    return close_open_blocks(labor_blocks.unionByName(open_blocks)).where(F.col("block_in") != F.col("block_out"))


def close_open_blocks(blocks: DataFrame) -> DataFrame:
    """Fill the two open ends of each employee's day from the neighbouring labor block.

    The clock-in block (no end) ends where the earliest labor not before it
    begins; the clock-out block (no start) starts where the latest labor not
    after it ends.  Without such labor the end stays NULL.
    """
    day = Window.partitionBy(*BLOCK_KEY)
    is_labor = F.col("block_in").isNotNull() & F.col("block_out").isNotNull()
    spans = blocks.withColumns({
        "first_in": F.max(F.when(F.col("block_out").isNull(), F.col("block_in"))).over(day),
        "last_out": F.max(F.when(F.col("block_in").isNull(), F.col("block_out"))).over(day),
    })
    first_end = F.min(F.when(is_labor & (F.col("block_in") >= F.col("first_in")), F.col("block_in"))).over(day)
    last_start = F.max(F.when(is_labor & (F.col("block_out") <= F.col("last_out")), F.col("block_out"))).over(day)
    return spans.withColumns({"first_end": first_end, "last_start": last_start}).select(
        *BLOCK_KEY,
        F.coalesce("block_in", "last_start").alias("block_in"),
        F.coalesce("block_out", "first_end").alias("block_out"),
        "mode",
        "cost_center",
    )


def trim_abutting(blocks: DataFrame) -> DataFrame:
    """Add ``out_final``: the end, one minute early where it meets the start of the next block (ordered by end)."""
    order = ["block_out", "block_in", F.col("mode").asc_nulls_first(), F.col("cost_center").asc_nulls_first()]
    following = F.lead("block_in").over(Window.partitionBy(*BLOCK_KEY).orderBy(*order))
    meets = F.col("block_out") == following
    return blocks.withColumn("out_final", F.when(meets, shift_time("block_out", minutes=-1)).otherwise(F.col("block_out")))


def blocks_by_employee_week(blocks: DataFrame) -> DataFrame:
    """Blocks and hours per employee and payroll week, which starts on Sunday.

    ``blocks`` are costed blocks.  Each belongs whole to the week of its start.
    A block that two payroll days hold counts twice.
    """
    timed = trim_abutting(blocks).select(
        "emp_empl_no", round_to_second("block_in").alias("starts"), round_to_second("out_final").alias("ends")
    )
    week_start = F.date_sub(F.to_date("starts"), F.dayofweek("starts") - 1)
    return timed.groupBy("emp_empl_no", week_start.alias("week_start")).agg(
        F.count("*").alias("blocks"), (F.sum(micros_between("starts", "ends")) / 3.6e9).alias("hours")
    )


def payroll_time_blocks(
    punches: DataFrame,
    labor: DataFrame,
    equipment: DataFrame,
    employees: DataFrame,
    start=None,
    end=None,
    zone: str = "America/Los_Angeles",
    shift_hours: float = SHIFT_HOURS,
    week_start: int = 1,
) -> DataFrame:
    """Daily costed payroll blocks in the 47-column import layout (plus ``work_date`` for partitioning).

    Labor may be logged by clocks that were not put forward in spring.  The
    skipped hour took no time, so a time in it is the moment of the change, and
    a block inside it is empty.
    """
    blocks = costed_blocks(punches, labor, equipment, employees, start, end, shift_hours, week_start)
    blocks = blocks.withColumns({c: shown_time(c, zone) for c in ("block_in", "block_out")}).where("block_in <> block_out")
    # A minute before the moment of the change lies before the skipped hour.
    trimmed = trim_abutting(blocks).withColumn("out_final", F.col("out_final") - skipped_time("out_final", zone))
    numbered = number_blocks(trimmed)
    values = {
        "Spreadsheet Key": F.col("key"),
        "Employee": F.col("emp_empl_no"),
        "Time Entry Code": F.lit(TIME_ENTRY_CODE),
        "Date": F.col("work_date"),
        "In Date Time": iso_local("block_in", zone),
        "Out Date Time": iso_local("out_final", zone),
        "Out Reason": F.lit(OUT_REASON),
        "Cost Center": F.col("cost_center"),
        "mode": F.concat_ws("", F.lit("Mode_"), F.col("mode")),
        "Fund": F.lit(FUND),
    }
    cols = [values.get(name, F.lit(None).cast("string")).alias(name) for name in PAYROLL_COLUMNS]
    return numbered.select(*cols, F.col("work_date").alias("work_date"))


def number_blocks(blocks: DataFrame) -> DataFrame:
    """Key 1..n across each day, by employee then block start.

    Blocks are numbered within one employee's day and shifted by the number of
    blocks of the day's earlier employees, so no task holds a whole day.  Two
    steps read the blocks; they are saved first so that the joins run once.
    """
    checkpoint_root(blocks.sparkSession)
    b = blocks.checkpoint()
    per_employee = b.groupBy(*BLOCK_KEY).count()
    earlier = Window.partitionBy("work_date").orderBy("emp_empl_no")
    offsets = per_employee.select(*BLOCK_KEY, (F.sum("count").over(earlier) - F.col("count")).alias("offset"))
    order = ["block_in", "out_final", F.col("mode").asc_nulls_first(), F.col("cost_center").asc_nulls_first()]
    place = F.row_number().over(Window.partitionBy(*BLOCK_KEY).orderBy(*order))
    return b.withColumn("place", place).join(offsets, BLOCK_KEY).withColumn("key", F.col("offset") + F.col("place"))
