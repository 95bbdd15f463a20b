"""Stages on documents without ids, with shared ids and with clashing columns; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from busyard.llm import decontamination, mixing, sharding, simhash
from busyard.llm.tables import saved, stored_row_key, working_tables

PHRASE = "how many buses leave the yard before six in the morning on sundays"


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(60)) for _ in range(40)]
    rows = [(None if i % 4 == 0 else i // 2, text, "en", f"https://common-crawl.example/{i % 3}", 5, 0.5) for i, text in enumerate(texts)]
    rows += [rows[3], rows[3], (rows[5][0], texts[5] + " " + PHRASE, None, None, None, None), (None, PHRASE, "en", "x", 1, 0.1), (7, None, None, None, None, None)]
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int, rank double").repartition(4).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("key", [None, stored_row_key])
def test_leaks_go_by_row_not_by_id(spark, docs, key):
    items = spark.createDataFrame([(1, PHRASE)], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, items, row_key=key and key())
    assert Counter(r.text for r in kept.collect()) == Counter(r.text for r in docs.collect() if PHRASE not in (r.text or ""))


def test_stored_key_and_numbering_agree(docs):
    rows = lambda frame: Counter(map(tuple, frame.collect()))
    assert rows(simhash.drop_near_duplicates(docs, row_key=stored_row_key())) == rows(simhash.drop_near_duplicates(docs))
    mixed = [mixing.mixed_documents(docs, F.lit(1), row_key=key) for key in (None, stored_row_key())]
    assert rows(mixed[0]) == rows(mixed[1])


def test_documents_lie_in_shard_order(docs):
    found = sharding.sharded_documents(docs, ["source", "lang"], ["doc_id"], 7, row_key=stored_row_key())
    assert found.columns == ["doc_id", "text", "lang", "source", "rank", "shard", "slot"]
    rows = found.collect()
    assert Counter(r.text for r in rows) == Counter(r.text for r in docs.collect())
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 7
    assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s in range(7) for i in range(sizes[s])]
    parts = found.groupBy(F.spark_partition_id().alias("p"), "shard").count().groupBy("shard").count().collect()
    assert all(r["count"] == 1 for r in parts)


def test_values_with_a_common_prefix_are_told_apart(spark):
    rows = spark.range(4000).selectExpr("concat('https://archive.example/site-', id % 40) as source", "(id % 97) / 100.0D as score")
    assert len(sharding._cuts(rows, "source", 8)) == 8 and len(sharding._cuts(rows, "score", 8)) == 8
    assert sharding._cuts(rows.limit(0), "source", 8) == []


def test_working_tables_are_removed(spark):
    with working_tables(spark):
        inside = saved(spark.range(3), "inside").inputFiles()[0].removeprefix("file:").removeprefix("//")
        assert os.path.exists(inside)
    assert not os.path.exists(os.path.dirname(inside))
