"""Load the operational tables from a folder of Parquet files.

Each table is read with its declared schema, so column pruning and filter
pushdown reach the Parquet scan, and later operators see stable types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from busyard import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stream_path(tables_dir: str, name: str) -> str:
    """Path of a table for a streaming read, be it one file or a folder of files.

    Streams take a plain path for a folder.  A pattern may match either, so this
    is one that matches the table alone.
    """
    return f"{tables_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


class Tables:
    """Lazy accessor: ``Tables(spark, path).stop_visits`` is a DataFrame."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            df = read_table(self.spark, self.tables_dir, name)
            self.__dict__[name] = df
            return df
        raise AttributeError(name)
