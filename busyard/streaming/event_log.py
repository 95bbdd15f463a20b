"""The video system's event log collected page by page, one current row per entry.

Entries come again on later pages, sometimes edited.  The table keeps, per
entry, its latest version and the times it was fetched, so pages may arrive in
any order or repeatedly.  It is partitioned by ranges of entry ids: a new page
touches the newest range and those of the entries it repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busyard.schemas import VIDEO_EVENT_LOG
from busyard.session import checkpoint_root
from busyard.streaming.tables import merge_by_key

#: Entry ids per partition of the table.
IDS_PER_RANGE = 1_000_000
#: What an entry says: site, start, label and notes.
_VERSION = VIDEO_EVENT_LOG[1:5]


def _current(rows: DataFrame) -> DataFrame:
    """One row per entry from rows with ``version``, ``last_fetched`` and ``fetch_times``."""
    return rows.groupBy("id_range", "event_log_id").agg(
        F.max_by("version", "last_fetched").alias("version"), F.max("last_fetched").alias("last_fetched"),
        F.array_distinct(F.flatten(F.collect_list("fetch_times"))).alias("fetch_times"),
    )


def merge_entries(entries: DataFrame, path: str) -> None:
    """Merge fetched log entries into the table at ``path``; repeats and older fetches change nothing newer."""
    fetched = entries.select(
        F.floor(F.col("event_log_id") / IDS_PER_RANGE).alias("id_range"), "event_log_id", F.struct(*_VERSION.fieldNames()).alias("version"),
        F.col("fetched_at").alias("last_fetched"), F.array("fetched_at").alias("fetch_times"),
    )
    checkpoint_root(entries.sparkSession)
    # The merge reads its rows more than once; the pages must not be.
    merge_by_key(_current(fetched).checkpoint(), path, "id_range", _current)


def collect_event_log(pages: DataFrame, path: str, checkpoint_path: str) -> None:
    """Merge all pages that the stream ``pages`` has by now, then stop; a restart goes on after them."""
    query = (
        pages.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda batch, _: merge_entries(batch, path)).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """The current row of every entry, with its first and last fetch and the number of fetches."""
    schema = f"id_range long, event_log_id long, version {_VERSION.simpleString()}, last_fetched timestamp_ntz, fetch_times array<timestamp_ntz>"
    return spark.read.schema(schema).parquet(path).select(
        "event_log_id", "version.*", F.array_min("fetch_times").alias("first_fetched"), "last_fetched",
        F.size("fetch_times").cast("long").alias("fetches"),
    )
