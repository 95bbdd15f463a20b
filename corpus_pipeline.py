"""From raw documents to a sharded training mix, one saved table per stage.

``run(spark, tables_dir)`` applies the stages of ``STAGES`` in order to the
``documents`` table.  A stage takes the session, the documents that its
predecessor kept, as read from their files, and the tables folder.  Its result
is written as Parquet under the session's checkpoint folder and read again for
the next one, so a lost executor never costs more than the stage at work.
Tables that a stage needed on the way are removed once its result is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busyard.llm import decontamination, mixing, quality_rules, sharding, simhash
from busyard.llm.queries import trusted_ids
from busyard.llm.tables import stored_row_key, working_tables
from busyard.session import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_accepted(docs, trusted_ids(spark, tables_dir))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, distance=3, row_key=stored_row_key())


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return decontamination.drop_contaminated(docs, benchmark, row_key=stored_row_key())


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights."""
    return mixing.mixed_documents(docs, F.col("place") % 3 + 1, row_key=stored_row_key())


def cut_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's shard and its slot in the shard."""
    return sharding.sharded_documents(docs, ["lang", "source", "n_chars"], ["doc_id", "n_chars"], 40, row_key=stored_row_key())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        with working_tables(spark):
            result = stage(spark, docs, tables_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
