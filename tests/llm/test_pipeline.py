"""The whole corpus pipeline on a small folder of tables; all texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

PHRASE = "how many buses leave the yard before six in the morning on sundays"


def _folder(spark, path: str) -> list[tuple]:
    rng = random.Random(4)
    common = [f"w{i}" for i in range(40)]  # few words, so that trusted texts know most pairs of them
    text = lambda: " ".join(rng.choice(common) for _ in range(300))
    good = [(None if i % 5 == 0 else i // 2, text(), ["en", "fr", None][i % 3], ["a", "b", None][i % 3], 0, {"depth": i}) for i in range(300)]
    junk = [(900, "too short", "en", "a", 0, None), (901, "", "en", "a", 0, None), (902, None, None, None, None, None), (903, "buy now " * 80, "en", "b", 0, None)]
    leaked = [(3, f"{text()} {PHRASE}", "en", "a", 0, None), (None, f"{PHRASE} {text()}", "en", "b", 0, None)]
    copies = [good[7], good[7], (950, good[8][1], "en", "b", 0, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, extra struct<depth: int>"
    spark.createDataFrame(good + junk + leaked + copies, schema).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, PHRASE)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(1, 150)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return good


def test_only_good_documents_reach_the_shards(spark, scratch):
    good = _folder(spark, scratch)
    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "extra", "shard", "slot"]
    rows = out.collect()
    texts = {r[1] for r in good}
    whole = Counter(r.text for r in rows if r.text in texts)
    # The mix repeats documents up to three times and may cut the last one of a quota.
    assert len(whole) >= 0.8 * len(texts) and max(whole.values()) <= 3
    assert all(any(t.startswith(r.text) for t in texts) for r in rows)
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1


def test_empty_tables_give_an_empty_result(spark, scratch):
    _folder(spark, f"{scratch}/full")
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{scratch}/full/{name}.parquet").limit(0).write.parquet(f"{scratch}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
