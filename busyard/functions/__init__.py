"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation; there is no Python
UDF in the package.
"""

from busyard.functions.calendar import (
    day_start,
    direction_code,
    iso_local,
    parse_pump_time,
    service_key,
    service_time_hhmm,
    shift_time,
    time_period,
)
from busyard.functions.measures import (
    MILES_PER_METER,
    meters_to_miles,
    round_measure,
    stop_offset_feet,
    to_nullable_long,
    vehicle_number,
)
from busyard.functions.text import (
    has_flag,
    mode_label,
    split_department,
    xml_escape,
    xml_row,
)
