"""Database reads through Spark's JDBC source.

A remote table or query becomes a DataFrame read in parallel ranges of a
numeric column; a day-bounded read adds a typed filter that Spark pushes
into the database's WHERE clause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_sql(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    fetch_size: int = 10_000,
    properties: dict | None = None,
) -> DataFrame:
    """A table, or a parenthesised query with an alias, read over JDBC in ``num_partitions`` ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query).option("fetchsize", fetch_size)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_sql_days(
    spark: SparkSession, url: str, table: str, day_col: str, start, end, **kwargs
) -> DataFrame:
    """Rows of ``table`` whose ``day_col`` lies in [start, end]; the filter reaches the database."""
    df = read_sql(spark, url, table, **kwargs)
    return df.where(F.col(day_col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))
