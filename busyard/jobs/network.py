"""Stop-network graph jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from busyard.operators import network
from busyard.sources.tables import Tables


def stop_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.stop_network_components(Tables(spark, tables_dir).stop_visits)


def scheduled_travel_time_from_hub(spark: SparkSession, tables_dir: str, origin: int = network.HUB_POINT) -> DataFrame:
    return network.scheduled_travel_time(Tables(spark, tables_dir).stop_visits, origin)


def transfer_hub_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.transfer_hub_rank(Tables(spark, tables_dir).stop_visits)
