"""Fleet lookups: finance register, seated capacity, maintenance equipment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busyard.functions.measures import vehicle_number
from busyard.operators.dimensions import valid_time_join, vehicle_versions
from busyard.operators.stops import distinct_stops, with_trips

REGISTER_COLUMNS = (
    "vehicle", "asset_id", "vin", "fleet", "description", "model_year", "purchase_year", "length",
    "license_plate", "acquisition_cost", "servicetype_ntd", "seated_capacity", "effective_from", "effective_to",
)


def vehicle_register(fleet_register: DataFrame) -> DataFrame:
    """The fourteen-column finance register, unfiltered and not de-duplicated."""
    return fleet_register.select(*REGISTER_COLUMNS)


def register_effective_on(register: DataFrame, day_col: Column) -> Column:
    """Register row in force on a day (``effective_to`` NULL means still current)."""
    return (register["effective_from"] <= day_col) & (
        register["effective_to"].isNull() | (day_col <= register["effective_to"])
    )


def stops_with_vehicle_number(stop_visits: DataFrame, trips: DataFrame, network_names: DataFrame) -> DataFrame:
    """Distinct stop events with their trip and every valid vehicle version's number."""
    rows = with_trips(distinct_stops(stop_visits), trips)
    rows = valid_time_join(rows, vehicle_versions(network_names), "vehicle_id", "vehicle_id")
    return rows.withColumn("vehicle_number", vehicle_number("vehicle_name"))


def stop_seated_capacity(
    stop_visits: DataFrame,
    trips: DataFrame,
    network_names: DataFrame,
    fleet_register: DataFrame,
    effective: bool = False,
) -> DataFrame:
    """Seated capacity of the vehicle in service at each stop event.

    By default the register's effective dates are ignored, as the stop extract
    does, so a vehicle with two register rows doubles its stops; with
    ``effective=True`` only the row in force that day matches.
    """
    base = stops_with_vehicle_number(stop_visits, trips, network_names).select(
        "opd_date", "event_no", "vehicle_number"
    )
    reg = fleet_register.select("vehicle", "seated_capacity", "effective_from", "effective_to")
    cond = base["vehicle_number"] == reg["vehicle"]
    if effective:
        cond = cond & register_effective_on(reg, base["opd_date"])
    return base.join(reg, cond, "left").select("opd_date", "event_no", "vehicle_number", "seated_capacity")


def crowded_stop_visits(
    stop_visits: DataFrame, trips: DataFrame, network_names: DataFrame, fleet_register: DataFrame
) -> DataFrame:
    """Stop departures whose estimated load exceeds the seated capacity in force that day."""
    base = stops_with_vehicle_number(stop_visits, trips, network_names).select(
        "opd_date", "event_no", "vehicle_number", "load"
    )
    reg = fleet_register.select("vehicle", "seated_capacity", "effective_from", "effective_to")
    cond = (base["vehicle_number"] == reg["vehicle"]) & register_effective_on(reg, base["opd_date"])
    return (
        base.join(reg, cond)
        .where(F.col("load") > F.col("seated_capacity"))
        .select("opd_date", "event_no", "vehicle_number", "load", "seated_capacity")
    )


def electric_vehicles(equipment: DataFrame) -> DataFrame:
    """Distinct equipment numbers whose fuel type is exactly ``E``."""
    return equipment.where(F.col("fuel_type") == "E").select("eq_equip_no").distinct()


def metered_vehicles(equipment: DataFrame) -> DataFrame:
    """Equipment with a mileage meter (class ``MILES``, type ``ASSET``) and its last reading."""
    return equipment.where((F.col("class_class_meter") == "MILES") & (F.col("asset_type") == "ASSET")).select(
        "eq_equip_no", "last_meter_1_reading"
    )


def gas_vehicles(equipment: DataFrame) -> DataFrame:
    """Equipment numbers with fuel type ``G`` (gasoline)."""
    return equipment.where(F.col("fuel_type") == "G").select(F.col("eq_equip_no").alias("ID"))
