"""Fuel-pump ticket exports: parse, quarantine, clean, summarise.

The exports land as text lines (file name, line number, text, landing
time).  Line 1 is a free-text preamble, line 2 the CSV header; columns are
found by header name, so either pump layout works.  Everything is
expressed per line with Spark's regex and array functions; the only
shuffles are the join of records to their file's header and the grouping
steps of the summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busyard.functions.calendar import format_ntz, parse_pump_time
from busyard.operators.fleet import electric_vehicles, metered_vehicles

#: One CSV field after its leading comma: a double-quoted field (a doubled
#: quote inside stands for one quote) or a run of non-commas.
#: The possessive repeat keeps very long quoted fields off the regex stack.
CSV_FIELD = r',("(?:[^"]|"")*+"|[^,]*)'
INTEGER_TEXT = r"^-?[0-9]+$"
NUMBER_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

#: Header names of the ticket columns in the pump exports.
RIH, VEHICLE, ODOMETER, FUEL, DATE = "RIH", "Vehicle Number", "Odometer", "Total Fuel", "Date"

#: Gasoline grade code of the pumps; anything else is diesel.
GAS_RIH = 103
GAS_TANK, DIESEL_TANK = "7", "5"
#: Placeholder vehicle number the pumps use for unassigned fills, and the
#: pooled vehicle numbers it is booked to (gas, diesel).
PLACEHOLDER_VEHICLE = 9999
POOLED_GAS_VEHICLE, POOLED_DIESEL_VEHICLE = "3", "2"


def csv_fields(line: Column) -> Column:
    """Split one CSV line into its unquoted fields (array of strings)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def _field(name: str) -> Column:
    idx = F.array_position(F.col("header"), F.lit(name)).cast("int")
    value = F.when(idx > 0, F.try_element_at(F.col("fields"), idx))
    return F.when(value != "", value)


def earliest_copies(lines: DataFrame) -> DataFrame:
    """Lines of each file name's first landed copy; later copies, edited or not, are ignored."""
    first = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    return lines.join(first, ["file_name", "landed_at"], "left_semi")


def ticket_records(lines: DataFrame) -> DataFrame:
    """Every data record of every landed copy with its fields resolved by header name.

    Returns one row per non-empty line after the header with the raw field
    texts (empty as NULL), ``field_count_ok`` and a ``reason`` that is NULL
    for a well-formed record.  The date is checked separately
    (``date_ok``), since parsing keeps the date text as it is.
    """
    headers = lines.where(F.col("line_no") == 2).select(
        "file_name", "landed_at", csv_fields(F.col("line")).alias("header")
    )
    body = lines.where((F.col("line_no") > 2) & (F.col("line") != "")).select(
        "file_name", "landed_at", "line_no", "line", csv_fields(F.col("line")).alias("fields"),
        (F.regexp_replace(F.concat(F.lit(","), "line"), CSV_FIELD, "") == "").alias("whole"),
    )
    rec = body.join(headers, ["file_name", "landed_at"], "left")
    counts_ok = F.col("header").isNotNull() & (F.size("fields") == F.size("header"))
    rec = rec.select(
        "file_name",
        "landed_at",
        "line_no",
        "line",
        counts_ok.alias("field_count_ok"),
        "whole",
        F.when(counts_ok, _field(RIH)).alias("rih_text"),
        F.when(counts_ok, _field(VEHICLE)).alias("vehicle_text"),
        F.when(counts_ok, _field(ODOMETER)).alias("odometer_text"),
        F.when(counts_ok, _field(FUEL)).alias("fuel_text"),
        F.when(counts_ok, _field(DATE)).alias("date_text"),
    )

    def bad(c: str, pattern: str, kind: str) -> Column:
        return F.col(c).isNotNull() & (~F.col(c).rlike(pattern) | F.col(c).try_cast(kind).isNull())

    reason = (
        F.when(~F.col("whole"), F.lit("text_after_quote"))
        .when(~F.col("field_count_ok"), F.lit("field_count"))
        .when(bad("rih_text", INTEGER_TEXT, "int"), F.lit("rih_not_integer"))
        .when(bad("vehicle_text", INTEGER_TEXT, "long"), F.lit("vehicle_not_integer"))
        .when(bad("odometer_text", INTEGER_TEXT, "long"), F.lit("odometer_not_integer"))
        .when(bad("fuel_text", NUMBER_TEXT, "double"), F.lit("fuel_not_number"))
    )
    date_ok, date_ts = parse_pump_time(F.col("date_text"))
    return rec.withColumn("reason", reason).withColumn("date_ok", F.coalesce(date_ok, F.lit(False))).withColumn(
        "pump_time", F.when(F.col("reason").isNull(), date_ts)
    )


def _typed(rec: DataFrame) -> DataFrame:
    return rec.select(
        "file_name",
        "landed_at",
        "line_no",
        F.col("rih_text").try_cast("int").alias("rih"),
        F.col("vehicle_text").try_cast("long").alias("vehicle_number"),
        F.col("odometer_text").try_cast("long").alias("odometer"),
        F.col("fuel_text").try_cast("double").alias("total_fuel"),
        "date_text",
        "pump_time",
        "date_ok",
    )


def ticket_csv_parse(lines: DataFrame) -> DataFrame:
    """Typed ticket records of every landed copy; malformed records are left out (see ``ticket_quarantine``)."""
    rec = ticket_records(lines).where(F.col("reason").isNull())
    return _typed(rec).select(
        "file_name", "landed_at", "line_no", "rih", "vehicle_number", "odometer", "total_fuel", "date_text"
    )


def ticket_quarantine(lines: DataFrame, check_date: bool = True) -> DataFrame:
    """Rejected records with file name, landing time, line number, text and reason."""
    rec = ticket_records(lines)
    reason = F.col("reason")
    if check_date:
        reason = F.coalesce(reason, F.when(~F.col("date_ok"), F.lit("date_unparseable")))
    return rec.select("file_name", "landed_at", "line_no", "line", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def is_void(vehicle_number: Column, total_fuel: Column) -> Column:
    """Zero fuel (numerically) or vehicle 0; missing values and negative fuel are not void."""
    return F.coalesce(total_fuel == 0, F.lit(False)) | F.coalesce(vehicle_number == 0, F.lit(False))


def clean_tickets(lines: DataFrame, equipment: DataFrame) -> DataFrame:
    """Typed, cleaned tickets of each file name's first copy.

    Steps: quarantine malformed records, drop void tickets, assign the tank
    by grade, take electric buses' odometer from the fleet master (NULL when
    it has no mileage meter), and book the placeholder vehicle to the pooled
    gas or diesel vehicle with no odometer.
    """
    rec = ticket_records(earliest_copies(lines)).where(F.col("reason").isNull() & F.col("date_ok"))
    t = _typed(rec).where(~is_void(F.col("vehicle_number"), F.col("total_fuel")))
    t = t.withColumn("vehicle_text", F.col("vehicle_number").cast("string"))
    electric = electric_vehicles(equipment).select(F.col("eq_equip_no").alias("vehicle_text"), F.lit(True).alias("electric"))
    meters = metered_vehicles(equipment).select(
        F.col("eq_equip_no").alias("vehicle_text"), F.col("last_meter_1_reading").alias("meter")
    )
    t = t.join(electric, "vehicle_text", "left").join(meters, "vehicle_text", "left")
    gas = F.coalesce(F.col("rih") == GAS_RIH, F.lit(False))
    placeholder = F.coalesce(F.col("vehicle_number") == PLACEHOLDER_VEHICLE, F.lit(False))
    odometer = F.when(F.col("electric").isNotNull(), F.col("meter")).otherwise(F.col("odometer"))
    return t.select(
        "file_name",
        "landed_at",
        "line_no",
        "rih",
        F.when(placeholder, F.when(gas, POOLED_GAS_VEHICLE).otherwise(POOLED_DIESEL_VEHICLE))
        .otherwise(F.col("vehicle_text"))
        .alias("vehicle_number"),
        F.when(placeholder, F.lit(None).cast("long")).otherwise(odometer).alias("odometer"),
        F.when(gas, GAS_TANK).otherwise(DIESEL_TANK).alias("tank"),
        "total_fuel",
        "pump_time",
    )


def plain_number(value: Column) -> Column:
    """A double as plain digits with at least one decimal, never in scientific notation."""
    digits = value.try_cast("decimal(38,12)").cast("string")
    plain = F.regexp_replace(digits, r"(\.[0-9]+?)0+$", "$1")
    return F.when(value.cast("string").contains("E"), F.coalesce(plain, value.cast("string"))).otherwise(value.cast("string"))


def upload_rows(tickets: DataFrame, op: str = "[i]", key: str = "test") -> DataFrame:
    """The seven text columns of the maintenance loader, NULL printed as empty text."""
    return tickets.select(
        "file_name",
        "line_no",
        F.lit(op).alias("op"),
        F.lit(key).alias("key"),
        F.coalesce(F.col("vehicle_number"), F.lit("")).alias("vehicle_number"),
        F.coalesce(F.col("odometer").cast("string"), F.lit("")).alias("odometer"),
        "tank",
        F.coalesce(plain_number(F.col("total_fuel")), F.lit("")).alias("total_fuel"),
        F.coalesce(format_ntz("pump_time"), F.lit("")).alias("date"),
    )


def fuel_file_manifest(lines: DataFrame) -> DataFrame:
    """Per landed copy: records, quarantined, void and kept tickets, and whether it was processed."""
    copies = lines.groupBy("file_name", "landed_at").agg(F.lit(1).alias("_"))
    first = lines.groupBy("file_name").agg(F.min("landed_at").alias("first_landed"))
    rec = ticket_records(lines)
    quarantined = F.col("reason").isNotNull() | ~F.col("date_ok")
    void = ~quarantined & is_void(F.col("vehicle_text").try_cast("long"), F.col("fuel_text").try_cast("double"))
    counts = rec.groupBy("file_name", "landed_at").agg(
        F.count("*").alias("records"), F.count_if(quarantined).alias("quarantined"), F.count_if(void).alias("void")
    )
    out = copies.join(first, "file_name").join(counts, ["file_name", "landed_at"], "left")
    z = F.lit(0).cast("long")
    return out.select(
        "file_name",
        "landed_at",
        (F.col("landed_at") == F.col("first_landed")).alias("processed"),
        F.coalesce("records", z).alias("records"),
        F.coalesce("quarantined", z).alias("quarantined"),
        F.coalesce("void", z).alias("void"),
        (F.coalesce("records", z) - F.coalesce("quarantined", z) - F.coalesce("void", z)).alias("kept"),
    )


def fuel_by_tank_daily(tickets: DataFrame) -> DataFrame:
    """Daily gallons dispensed and ticket count per storage tank."""
    return tickets.groupBy(F.to_date("pump_time").alias("day"), "tank").agg(
        F.count("*").alias("tickets"),
        F.sum(F.col("total_fuel").cast("decimal(24,6)")).cast("double").alias("gallons"),
    )


def vehicle_fuel_economy(tickets: DataFrame) -> DataFrame:
    """Miles per gallon per vehicle from consecutive cleaned tickets.

    Miles are the last minus the first odometer in pump-time order; the
    fuel of the first ticket is excluded because it was burned before the
    first reading.  Tickets without a vehicle form a group of their own.
    ``min``/``max`` over structs find the first and last
    tickets in one partial aggregate, so a busy vehicle is combined map-side.
    """
    t = tickets.where(
        F.col("odometer").isNotNull()
        & F.col("total_fuel").isNotNull()
        & ~F.coalesce(F.col("vehicle_number").isin(POOLED_DIESEL_VEHICLE, POOLED_GAS_VEHICLE), F.lit(False))
    ).withColumn("fuel", F.col("total_fuel").cast("decimal(24,6)"))
    order = F.struct("pump_time", "file_name", "line_no", "odometer", "fuel")
    agg = t.groupBy("vehicle_number").agg(
        F.count("*").alias("tickets"),
        F.min(order).alias("first"),
        F.max(order).alias("last"),
        F.sum("fuel").alias("fuel_sum"),
    ).where(F.col("tickets") >= 2)
    gallons = F.col("fuel_sum") - F.col("first.fuel")
    return agg.select(
        "vehicle_number",
        "tickets",
        (F.col("last.odometer") - F.col("first.odometer")).alias("miles"),
        gallons.cast("double").alias("gallons"),
        F.when(gallons != 0, (F.col("last.odometer") - F.col("first.odometer")) / gallons.cast("double")).alias("mpg"),
    )


def tank_levels(tanks: DataFrame, ids=("4", "5", "6")) -> DataFrame:
    """Quantity on hand and last update time of the diesel storage tanks."""
    return tanks.where(F.col("tank_no").isin(*ids)).select("tank_no", "qty_on_hand", "updated_at")

