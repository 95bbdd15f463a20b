"""Declared schemas of the input tables and of the fixed output layouts.

Reading with a declared schema keeps numeric-looking codes as text (leading
zeros survive), pins timestamps to wall-clock ``TIMESTAMP_NTZ`` and makes a
drifted source fail loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, D, DT, TS = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STOP_VISITS = _schema(
    ("event_no", L), ("opd_date", DT), ("event_trip", L), ("nom_arr_time", L), ("act_arr_time", L),
    ("act_dep_time", L), ("act_dwelltime", L), ("point_id", L), ("point_code", S), ("point_role", S),
    ("point_action", S), ("load", L), ("psngr_in", L), ("psngr_out", L), ("psngr_in_org", L),
    ("psngr_out_org", L), ("nom_meters", L),
)
STOP_OPERATORS = _schema(("opd_date", DT), ("event_no_trip", L), ("act_dep_time", L), ("employee_id", L))
STOP_SENSORS = _schema(
    ("event_no", L), ("opd_date", DT), ("meters", L), ("gps_latitude", D), ("gps_longitude", D),
    ("wheelchair_count", L), ("received_at", TS),
)
TRIPS = _schema(
    ("event_no", L), ("opd_date", DT), ("time_grp_id", L), ("vehicle_id", L), ("line_id", L),
    ("daytype_name", S), ("week_day_name", S), ("day_of_week", I), ("trip_role", S), ("point_id_dep", L),
    ("point_id_end", L), ("block_name", S), ("direction", S), ("nom_meter_pattern", L), ("nom_dep_time", L),
)
NETWORK_POINTS = _schema(
    ("point_id", L), ("point_name", S), ("gps_latitude", D), ("gps_longitude", D), ("valid_from", DT),
    ("valid_until", DT),
)
NETWORK_NAMES = _schema(("object_id", L), ("kind", S), ("short_name", S), ("valid_from", DT), ("valid_until", DT))
FLEET_REGISTER = _schema(
    ("vehicle", L), ("asset_id", S), ("vin", S), ("fleet", S), ("description", S), ("model_year", I),
    ("purchase_year", I), ("length", I), ("license_plate", S), ("acquisition_cost", T.DecimalType(14, 2)),
    ("servicetype_ntd", S), ("seated_capacity", I), ("effective_from", DT), ("effective_to", DT),
)
EQUIPMENT = _schema(
    ("eq_equip_no", S), ("last_meter_1_reading", L), ("class_class_meter", S), ("asset_type", S),
    ("cpy_company_code", S), ("tax_tax_code", S), ("fuel_type", S),
)
FUEL_TICKET_LINES = _schema(("file_name", S), ("line_no", L), ("line", S), ("landed_at", TS))
CLOCK_PUNCHES = _schema(("emp_empl_no", S), ("datetime_in", TS), ("datetime_out", TS))
LABOR_ENTRIES = _schema(
    ("emp_empl_no", S), ("lab_date", TS), ("lab_start_datetime", TS), ("lab_end_datetime", TS),
    ("indirect_flag", S), ("loc_work_order_loc", S), ("eq_equip_no", S), ("task_task_code", S),
    ("benchmark_task_code", S),
)
EMPLOYEES = _schema(("emp_empl_no", S), ("dept_dept_code", S))
VIDEO_EVENT_LOG = _schema(
    ("event_log_id", L), ("site_name", S), ("event_start", L), ("event_label", S), ("notes", S), ("fetched_at", TS),
)
CLIP_REQUESTS = _schema(
    ("request_id", L), ("site_name_list", T.ArrayType(S)), ("camera_list", T.ArrayType(T.BooleanType())), ("duration", I),
    ("event_label", S), ("notes", S), ("notify_user", T.BooleanType()), ("clip_quality", T.BooleanType()), ("start_time", L),
    ("segment_length", I),
)
VIDEO_CLIPS = _schema(
    ("clip_id", L), ("event_log_id", L), ("request_id", L), ("site_name", S), ("camera", I), ("start_time", L), ("duration", I),
    ("status", S),
)

TABLES: dict[str, T.StructType] = {
    "stop_visits": STOP_VISITS,
    "stop_operators": STOP_OPERATORS,
    "stop_sensors": STOP_SENSORS,
    "trips": TRIPS,
    "network_points": NETWORK_POINTS,
    "network_names": NETWORK_NAMES,
    "fleet_register": FLEET_REGISTER,
    "equipment": EQUIPMENT,
    "fuel_ticket_lines": FUEL_TICKET_LINES,
    "clock_punches": CLOCK_PUNCHES,
    "labor_entries": LABOR_ENTRIES,
    "employees": EMPLOYEES,
    "video_event_log": VIDEO_EVENT_LOG,
    "clip_requests": CLIP_REQUESTS,
    "video_clips": VIDEO_CLIPS,
}

#: The 28-column stop extract: (name, type, nullable).  Nullable columns are
#: the ones the extract may legitimately leave empty.
STOP_EXTRACT_LAYOUT: list[tuple[str, T.DataType, bool]] = [
    ("SERVICE_DATE", DT, False), ("VEHICLE_NUMBER", L, False), ("LEAVE_TIME", L, False), ("TRAIN", L, False),
    ("ROUTE_NUMBER", L, False), ("DIRECTIONAL", S, False), ("SERVICE_KEY", S, False), ("TRIP_NUMBER", L, False),
    ("STOP_TIME", L, True), ("ARRIVE_TIME", L, False), ("DWELL", L, False), ("LOCATION_ID", L, False),
    ("DOOR", L, False), ("LIFT", L, False), ("ONS", L, False), ("OFFS", L, False), ("ESTIMATED_LOAD", L, False),
    ("MAXIMUM_SPEED", D, True), ("TRAIN_MILEAGE", D, False), ("PATTERN_DISTANCE", D, False),
    ("LOCATION_DISTANCE", D, True), ("X_COORDINATE", D, True), ("Y_COORDINATE", D, True),
    ("DATA_SOURCE", L, False), ("SCHEDULE_STATUS", L, False), ("TRIP_ID", L, False),
    ("SEATED_CAPACITY", L, True), ("TIME_PERIOD", S, False),
]
STOP_EXTRACT = T.StructType([T.StructField(n, t, nullable) for n, t, nullable in STOP_EXTRACT_LAYOUT])
