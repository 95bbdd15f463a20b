"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from busyard.session import scratch_path

ROW_KEY = "_row"
#: Lists of the folders written inside each open ``working_tables`` block.
_open_blocks: list[list[str]] = []


def saved(table: DataFrame, purpose: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``table`` once and read it back, so that later steps never redo it.

    The files lie under ``spark.checkpoint.dir``, which all executors share.
    Where rows are large, ``rows_at_once`` bounds how many of them a task holds
    in memory when it writes or reads the table.
    """
    path = scratch_path(table.sparkSession, purpose)
    for block in _open_blocks:
        block.append(path)
    # Spark reads rows in batches that end with their row group.
    groups = {"parquet.block.row.count.limit": rows_at_once, "parquet.page.size.row.check.min": 1} if rows_at_once else {}
    table.write.options(**groups).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end of the block, the tables that ``saved`` wrote inside it.

    Results that build on them must have been written by then.
    """
    paths: list[str] = []
    _open_blocks.append(paths)
    try:
        yield
    finally:
        _open_blocks.remove(paths)
        for path in paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored_row_key() -> Column:
    """A key of its own for every row of a table read straight from Parquet files: the file and the row's place in it."""
    return F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))


def with_row_key(table: DataFrame, row_key: Column | None = None) -> DataFrame:
    """Add ``ROW_KEY``, a key of its own for every row, also for equal ones.

    ``row_key`` names the key if the rows have one.  Otherwise rows are
    numbered and the table is saved with the numbers, since Spark may number
    them differently when it computes them again.
    """
    if row_key is not None:
        return table.withColumn(ROW_KEY, row_key)
    return saved(table.withColumn(ROW_KEY, F.monotonically_increasing_id()), "numbered-rows")
