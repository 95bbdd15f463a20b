"""Daily boardings per stop point, kept current while stop events stream in.

State: the set of stop events already counted (streaming de-duplication on
``event_no``) and the running totals per (day, point) (streaming
aggregation).  Both live in the checkpoint's state store, partitioned by
key, so a restart resumes without counting an event twice.  Each
micro-batch emits the changed totals (update mode), which replace the rows
with the same key in the output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busyard.schemas import STOP_VISITS
from busyard.streaming.tables import ANY_AGE, merge_by_key


def boardings_updates(stream: DataFrame) -> DataFrame:
    """Streaming plan: distinct stop events, then totals per (opd_date, point_id).

    The state keeps every event number ever seen, so events may arrive
    arbitrarily late (use the RocksDB state store).
    """
    return stream.dropDuplicates(["event_no"]).groupBy("opd_date", "point_id").agg(
        F.count("*").alias("events"),
        F.sum("psngr_in").alias("boardings"),
        F.sum("psngr_out").alias("alightings"),
    )


def _replace_by_key(combined: DataFrame) -> DataFrame:
    # A key present in the batch carries its complete new totals.
    ranked = combined.groupBy("opd_date", "point_id").agg(
        F.max_by(F.struct("events", "boardings", "alightings"), F.col("__new").cast("int")).alias("v")
    )
    return ranked.select("opd_date", "point_id", "v.*")


def run_stop_boardings_stream(
    spark: SparkSession,
    source_dir: str,
    output_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
    path_glob: str | None = None,
) -> None:
    """Process every stop-event file now in ``source_dir`` and stop (restartable)."""
    reader = spark.readStream.schema(STOP_VISITS).option("maxFileAge", ANY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    updates = boardings_updates(reader.parquet(source_dir))
    query = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda df, _: merge_by_key(df, output_path, "opd_date", _replace_by_key))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_boardings(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(output_path).select("opd_date", "point_id", "events", "boardings", "alightings")
