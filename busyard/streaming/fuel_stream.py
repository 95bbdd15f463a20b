"""Fuel-pump exports cleaned as they land, once per file name.

Pump exports arrive as copies of files (a later copy of the same name may
arrive, edited or not), either in a landing folder or as the lines of a
table.  Each micro-batch of the stream:

1. keeps, per file name, its earliest copy in the batch and drops names
   already handled by earlier batches (a small table of processed names,
   partitioned by batch id);
2. runs the batch cleaning operators on their lines;
3. overwrites, per file name, the cleaned tickets, the quarantined records
   and the loader workbook (a header-only workbook when nothing survives);
4. records the names it handled under its own batch id.

A replayed batch sees only names from earlier batches as done, so it redoes
and overwrites exactly its own outputs; the file source's checkpoint keeps
already-read files from being read again after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busyard.operators import fuel
from busyard.schemas import FUEL_TICKET_LINES
from busyard.session import checkpoint_root
from busyard.sources.workbook import workbook_fragments, write_xml_workbooks
from busyard.streaming.tables import ANY_AGE, table_exists


def landed_files(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming frame of landed copies: (file_name, landed_at, value) with the whole file text."""
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    reader = reader.option("maxFileAge", ANY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing_dir).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        "value",
    )


def file_lines(copies: DataFrame) -> DataFrame:
    """Split whole-file copies into numbered lines (line 1 first), dropping a trailing carriage return."""
    return copies.select(
        "file_name", "landed_at", F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line")
    ).select(
        "file_name", "landed_at", (F.col("pos") + 1).cast("long").alias("line_no"),
        F.regexp_replace("line", "\r$", "").alias("line"),
    )


def landed_lines(spark: SparkSession, folder: str, path_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Streaming frame of a table that holds the lines of every landed copy; a copy arrives whole."""
    reader = spark.readStream.schema(FUEL_TICKET_LINES).option("maxFileAge", ANY_AGE)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def process_fuel_batch(batch: DataFrame, batch_id: int, equipment: DataFrame, output_dir: str) -> None:
    spark = batch.sparkSession
    out = output_dir.rstrip("/")
    first = batch.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    copies = batch.join(first, ["file_name", "landed_at"], "left_semi")
    processed_path = f"{out}/processed"
    if table_exists(spark, processed_path):
        done = spark.read.parquet(processed_path).where(F.col("batch_id") < batch_id).select("file_name")
        copies = copies.join(done, "file_name", "left_anti")
    checkpoint_root(spark)
    lines = copies.select("file_name", "landed_at", "line_no", "line").checkpoint(eager=True)
    names = lines.select("file_name", "landed_at").distinct()
    if names.isEmpty():
        return
    tickets = fuel.upload_rows(fuel.clean_tickets(lines, equipment))
    (
        tickets.repartition("file_name").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name").parquet(f"{out}/tickets")
    )
    quarantine = fuel.ticket_quarantine(lines)
    (
        quarantine.repartition("file_name").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name").parquet(f"{out}/quarantine")
    )
    write_xml_workbooks(workbook_fragments(tickets, names), f"{out}/workbooks")
    (
        names.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
        .parquet(processed_path)
    )


def run_fuel_ticket_stream(lines: DataFrame, equipment: DataFrame, output_dir: str, checkpoint_path: str) -> None:
    """Process every copy that has landed by now and stop (restartable).

    ``lines`` is a stream from ``landed_lines``, or from ``landed_files`` through ``file_lines``.
    """
    query = (
        lines
        .writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda df, bid: process_fuel_batch(df, bid, equipment, output_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_stream_tickets(spark: SparkSession, output_dir: str) -> DataFrame:
    """Cleaned tickets written so far, in the loader's seven text columns plus file and line."""
    path = f"{output_dir.rstrip('/')}/tickets"
    cols = ["file_name", "line_no", "op", "key", "vehicle_number", "odometer", "tank", "total_fuel", "date"]
    if not table_exists(spark, path):
        return spark.createDataFrame([], "file_name string, line_no long, op string, key string, vehicle_number string, "
                                         "odometer string, tank string, total_fuel string, date string")
    return spark.read.parquet(path).select(*cols)
