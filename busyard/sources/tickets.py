"""Batch reader for landed pump-export files (preamble line, then a CSV header).

Spark's CSV reader cannot skip a preamble line (``skipRows`` is ignored) and
the two pump layouts have different columns, so each file is read whole,
split into numbered lines, and parsed by ``busyard.operators.fuel`` with
columns resolved from the file's own header.  Whole-file reads parallelise
across files; each file must fit in one task, which pump exports do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busyard.streaming.fuel_stream import file_lines


def read_ticket_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines (file_name, landed_at, line_no, line) of every pump export under ``path``.

    ``landed_at`` is the file's modification time as wall clock in the
    session time zone.
    """
    whole = (
        spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
        .select(
            F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
            "value",
        )
    )
    return file_lines(whole)
