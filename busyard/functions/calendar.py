"""Service-day, payroll and time-zone expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Time-of-day bands of the stop extract, as inclusive ranges of seconds
#: after midnight (departure time taken modulo 86,400).  The night band wraps
#: past midnight until 03:00:00; 03:00:01-03:59:59 belongs to no band.
TIME_BANDS = (
    ("AM", 14400, 35999),
    ("MID", 36000, 53999),
    ("PM", 54000, 68399),
    ("EVE", 68400, 86399),
    ("EVE", 0, 10800),
)

#: Pump timestamps as the fuel-management system prints them.
PUMP_TIME_FORMAT = "M/d/yyyy h:mm a"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_period(seconds: Column | str, bands=TIME_BANDS, default: str = "NA") -> Column:
    """Band of a service-day time; ``%`` keeps the dividend's sign, so negatives fall to the default."""
    t = _col(seconds) % 86400
    expr = None
    for label, lo, hi in bands:
        cond = t.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def direction_code(direction: Column | str) -> Column:
    """0 for eastbound or northbound, 1 for westbound or southbound, else NULL."""
    d = _col(direction)
    return F.when(d.isin("EB", "NB"), F.lit(0)).when(d.isin("WB", "SB"), F.lit(1)).otherwise(F.lit(None).cast("int"))


def service_key(week_day_name: Column | str, daytype_name: Column | str, day_of_week: Column | str) -> Column:
    """Schedule key: Saturday S, Sunday U, other holidays X, Monday-Friday W (first match)."""
    wd, dt, dow = _col(week_day_name), _col(daytype_name), _col(day_of_week)
    return (
        F.when(wd == "Saturday", "S")
        .when(wd == "Sunday", "U")
        .when(dt == "Sun / Hol", "X")
        .when(dow.between(1, 5), "W")
        .otherwise(F.lit(None).cast("string"))
    )


def service_time_hhmm(seconds: Column | str) -> Column:
    """``HH:MM`` of a service-day time; hours keep counting past 24."""
    s = _col(seconds)
    return F.format_string("%02d:%02d", F.floor(s / 3600).cast("long"), F.floor((s % 3600) / 60).cast("long"))


def parse_pump_time(text: Column | str) -> tuple[Column, Column]:
    """Repair and parse a pump time.

    The pump prints hour 0 for 12, so `` 0:`` becomes `` 12:`` first.  Returns
    ``(is_valid, timestamp_ntz)``; the timestamp is only computed for valid
    text, so bad text never raises.
    """
    repaired = F.replace(_col(text), F.lit(" 0:"), F.lit(" 12:"))
    valid = F.try_to_timestamp(repaired, F.lit(PUMP_TIME_FORMAT)).isNotNull()
    parsed = F.when(valid, F.to_timestamp_ntz(repaired, F.lit(PUMP_TIME_FORMAT)))
    return valid, parsed


def shift_time(ts: Column | str, hours: float = 0, minutes: float = 0, days: int = 0) -> Column:
    """Wall-clock timestamp moved by a fixed amount."""
    total_seconds = days * 86400 + hours * 3600 + minutes * 60
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(total_seconds).cast("decimal(18,6)"))


def service_moment(day: Column | str, seconds: Column | str) -> Column:
    """Wall-clock time of a service-day time: its day's midnight plus the seconds, ignoring clock changes."""
    return day_start(day) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), _col(seconds).cast("decimal(18,6)"))


def day_start(d: Column | str) -> Column:
    """Midnight (wall clock) at the start of a date or timestamp's day."""
    return F.to_date(_col(d)).cast("timestamp_ntz")


def round_to_second(ts: Column | str) -> Column:
    """Wall-clock timestamp rounded to whole seconds (half a second up), without any time zone."""
    t = _col(ts) + F.expr("INTERVAL '0.5' SECOND")
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t))


def format_ntz(ts: Column | str, sep: str = " ") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a wall-clock timestamp (fraction dropped).

    Built from the timestamp's fields, which Spark reads without a time
    zone; ``date_format`` would pass a TIMESTAMP_NTZ through the session
    zone and shift wall times that the session zone skips.
    """
    t = _col(ts)
    text = F.format_string(
        f"%04d-%02d-%02d{sep}%02d:%02d:%02d", F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t)
    )
    return F.when(t.isNotNull(), text)


def skipped_time(wall: Column | str, zone: str) -> Column:
    """How far the zone's clocks jumped over a wall time (to the second); zero for a time that they showed."""
    rounded = round_to_second(wall)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), F.convert_timezone(F.lit(zone), F.lit("UTC"), rounded)) - rounded


def shown_time(wall: Column | str, zone: str) -> Column:
    """The wall time, or, if the zone's clocks jumped over it, the time they jumped to.

    Clocks jump from a full hour on, by an hour at most.
    """
    t, jump = round_to_second(wall), skipped_time(wall, zone)
    hour = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
    return F.when(jump > F.expr("INTERVAL '0' SECOND"), hour + jump).otherwise(_col(wall))


def iso_local(wall: Column | str, zone: str = "America/Los_Angeles") -> Column:
    """ISO 8601 text of a wall-clock time with the zone's offset, e.g. ``2024-01-06T18:00:00-08:00``.

    The time is rounded to whole seconds (half a second up).  In the repeated
    autumn hour the later instant is taken; a time in the skipped spring hour
    does not exist and raises.  The result does not depend on the session
    time zone: fields are read without a zone and every conversion names
    both zones.
    """
    rounded = round_to_second(wall)
    text = format_ntz(rounded, "T")
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), rounded)
    back = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    later = utc + F.expr("INTERVAL 1 HOUR")
    later_back = F.convert_timezone(F.lit("UTC"), F.lit(zone), later)
    instant = (
        F.when(back != rounded, F.raise_error(F.concat(F.lit(f"wall time does not exist in {zone}: "), text)).cast("timestamp_ntz"))
        .when(later_back == rounded, later)
        .otherwise(utc)
    )
    minutes = F.timestamp_diff("MINUTE", instant, rounded)
    sign = F.when(minutes < 0, "-").otherwise("+")
    mag = F.abs(minutes)
    offset = F.format_string("%s%02d:%02d", sign, (mag / 60).cast("int"), (mag % 60).cast("int"))
    return F.when(rounded.isNotNull(), F.concat(text, offset))
