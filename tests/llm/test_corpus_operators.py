"""Corpus operators against plain Python on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from busyard.llm import decontamination, mixing, personal_data, quality_rules, repeated_bytes, repeated_words, sharding, simhash, site_quality, url_filter


def _texts() -> list[str | None]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    passage = " ".join(word() for _ in range(40))
    texts = [" ".join(word() for _ in range(rng.randint(0, 120))) for _ in range(25)]
    texts[3] = texts[7] = texts[1]
    for i in (2, 9, 11):
        texts[i] += "\n" + passage
    return [*texts, None, "", " \n\t ", "one", "ha " * 300, "\n".join([passage] * 3), passage + " " + " ".join(word() for _ in range(6000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)


def test_word_counts(docs):
    trusted = docs.where("doc_id < 5").select("doc_id")
    for row in quality_rules.quality_rules(docs, trusted).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
        assert (row.verdict.n_words, row.verdict.word_chars, row.verdict.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    assert quality_rules.quality_rules(docs.limit(0), trusted).count() == 0


def test_repeated_words(docs):
    seen: dict[tuple, int] = {}
    for i, text in enumerate(_texts()):
        words = (text or "").split()
        for k in range(len(words) - 12):
            seen.setdefault(tuple(words[k:k + 13]), i)
    found = {r.doc_id: r.left for r in repeated_words.remove_repeated_words(docs).collect()}
    for i, text in enumerate(_texts()):
        words = (text or "").split()
        gone = {j for k in range(len(words) - 12) if seen[tuple(words[k:k + 13])] < i for j in range(k, k + 13)}
        assert found[i].text == " ".join(w for j, w in enumerate(words) if j not in gone)


def test_repeated_bytes_also_across_shards(docs):
    seen, kept = set(), {}
    for i, text in enumerate(_texts()):
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - 99):
            window = data[k:k + 100]
            gone |= set(range(k, k + 100)) if window in seen else set()
            seen.add(window)
        kept[i] = len(data) - len(gone)
    left = {r.doc_id: r.left for r in repeated_bytes.remove_repeated_bytes(docs).collect()}
    assert {i: r.n_bytes - r.n_removed for i, r in left.items()} == kept
    whole, tiny = (repeated_bytes.repeated_spans(docs, shard_bytes=n).collect() for n in (1 << 19, 1))
    cover = lambda spans: {(s.doc_id, b) for s in spans for b in range(s.start, s.stop)}
    assert cover(whole) == cover(tiny)


def test_repeated_rows_keep_their_text(spark):
    rng = random.Random(8)
    one, two = ("".join(rng.choices("abcdefgh", k=400)) for _ in range(2))
    rows = [(1, one), (1, one), (2, two + one[:150]), (2, two + one[:150]), (3, two), (4, two[:200] * 2), (4, two[:200] * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = sorted((r.doc_id, r.left.n_bytes - r.left.n_removed) for r in repeated_bytes.remove_repeated_bytes(docs).collect())
    assert left == [(1, 400), (1, 400), (2, 400), (2, 400), (3, 0), (4, 0), (4, 0)]
    looped = spark.createDataFrame([(1, one + one), (1, one + one)], "doc_id long, text string")
    for size in (1 << 19, 1):
        spans = repeated_bytes.repeated_spans(looped, shard_bytes=size).collect()
        assert {b for s in spans for b in range(s.start, s.stop)} == set(range(400, 800))


def test_fingerprints_and_links(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = base + [b ^ sum(1 << i for i in rng.sample(range(64), n)) for b in base for n in (1, 2, 3, 4)]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(i, p) for i, p in enumerate(signed)], "doc_id long, fingerprint long")
    expected = {(min(a, b), max(a, b)) for a in signed for b in signed if a != b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert {(r.a, r.b) for r in simhash.links(frame).collect()} == expected
    assert simhash.text_fingerprint("A b", 3) & (2**64 - 1) == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.text_fingerprint(None, 3) == 0


def test_near_duplicate_groups(docs):
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert groups[1] == groups[3] == groups[7] and len(groups) == len(_texts())
    assert groups[25] == groups[26] == groups[27]


def test_one_row_of_each_group_stays(spark):
    one, two, three = (" ".join(f"{p}{i}" for i in range(60)) for p in "abc")
    rows = [(None, one), (None, two), (5, three), (5, three), (None, three), (6, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [(r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(None, one), (None, two), (5, three)]


def test_phrases_and_near_phrases(spark):
    docs = spark.createDataFrame([(1, "x The quick brown fox jumps"), (2, "the quick red brown fox"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "quick, BROWN fox"), (8, None), (9, "")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contamination(docs, items, window=3).collect()}
    assert (found[1].n_hit, found[1].item_ids, found[2].contaminated, found[3].n_words) == (3, ["7"], False, 0)
    near = decontamination.contamination(docs, items, window=3, slack=1).where("contaminated")
    assert {r.doc_id for r in near.collect()} == {1, 2}


def test_seats_follow_highest_quotients(spark):
    claims = [53, 24, 23, 7, 7, 0]
    frame = spark.createDataFrame([(i, float(c), 31) for i, c in enumerate(claims)], "u int, claim double, places long")
    seats = [0] * len(claims)
    for _ in range(31):
        seats[max(range(len(claims)), key=lambda i: (claims[i] / (2 * seats[i] + 1), -i))] += 1
    assert {r.u: r.seats for r in mixing.apportion(frame, "u", []).collect()} == dict(enumerate(seats))


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (i % 50), None if i % 7 == 0 else f"s{i % 3}") for i in range(600)]
    mix = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), F.col("place") % 3 + 1, block=8).collect()
    assert all(0 <= r.taken <= 3 * r.size for r in mix) and len(mix) == 600
    assert abs(sum(r.taken for r in mix) - sum(r.size for r in mix)) <= 8


def test_mixed_documents_count_every_row(spark):
    rows = [(None, "a " * 30, "s"), (None, "b " * 10, "s"), (4, "c " * 20, "s"), (4, "d " * 40, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mixed_documents(docs, F.lit(1), block=1).collect()
    assert Counter(r.text for r in mixed) == Counter(r[1] for r in rows)


def test_hilbert_neighbours_and_even_shards(spark):
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    path = grid[np.argsort(sharding.hilbert_index(grid, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    rows = spark.range(103).selectExpr("id", "id % 5 as a", "cast(id % 3 as string) as b")
    sizes = Counter(r.shard for r in sharding.hilbert_shards(rows, ["a", "b"], ["id"], 10).collect())
    assert sorted(sizes.values()) == [10] * 7 + [11] * 3


def test_personal_data(spark):
    """Invented addresses, numbers and keys."""
    text = "é a.b@c.example, 1.2.3.400 10.0.0.1 card 4111 1111 1111 1111 or +1 (555) 010-9999 password=a1b2c3d4e5f6a7b8c9"
    filler = [(i, "averyverylongordinaryword " * 5) for i in range(1, 30)] + [(i, f"token = {i:040x}") for i in range(30, 60)]
    docs = spark.createDataFrame([(0, text), (-1, None), *filler], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.personal_data(docs).collect()}
    kinds = [(personal_data.KINDS[s.kind], text[s.start:s.end]) for s in found[0].base]
    assert kinds == [("email", "a.b@c.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert found[-1].found == [] and found[1].found == [] and len(found[40].found) == 1


def test_url_rules_and_templates(spark):
    rows = [(i, f"http://Shop.example/item/{i}?x") for i in range(60)] + [(60 + i, f"http://shop.example/about/{i}") for i in range(60)] + [(999, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    bad = F.when(F.startswith("path", F.lit("/item")), 1).when(F.startswith("path", F.lit("/about")), 0)
    found = {r.page_id: r for r in url_filter.filter_urls(pages, [("allow", "example/item/7")], bad).collect()}
    assert found[3].template == "/item/*" and found[3].verdict == "block" and found[70].verdict == "allow"
    assert (found[7].rule, found[7].verdict, found[999].host) == ("example/item/7", "allow", "")


def test_deep_branches_are_told_apart(spark):
    urls = [f"http://a.example/2024/01/15/x/{kind}/{i}/end" for kind in ("casino", "news") for i in range(40)]
    pages = spark.createDataFrame(list(enumerate([*urls, urls[0], "http://a.example/2023/1/2/3/4"])), "page_id long, url string")
    bad = F.when(F.col("page_id") % 2 == 0, F.contains("path", F.lit("casino")).cast("int"))
    found = {r.page_id: (r.template, r.verdict) for r in url_filter.filter_urls(pages, [], bad).collect()}
    casino, news = ("/2024/01/15/x/casino/*/end", "block"), ("/2024/01/15/x/news/*/end", "allow")
    assert [found[i] for i in range(81)] == [casino] * 40 + [news] * 40 + [casino]
    assert found[81][0] == "/2023/1/2/3/4"


def test_small_bad_hosts_are_blocked(spark):
    hosts = [(f"{kind}{n}.example", n) for kind, most in (("bad", 5), ("good", 12)) for n in range(1, most + 1)]
    urls = [f"http://{host}/{page}" for host, n in hosts for page in [*range(n), "new"]]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://unknown.example/0"])), "page_id long, url string")
    bad = F.when((F.col("path") != "/new") & (F.col("host") != "unknown.example"), F.startswith("host", F.lit("bad")).cast("int"))
    found = url_filter.filter_urls(pages, [], bad).collect()
    assert {(r.host, r.path) for r in found if r.verdict == "block"} == {(r.host, r.path) for r in found if r.host.startswith("bad")}


def test_site_classifier_on_held_out_texts(spark):
    rng = random.Random(1)
    good, poor = [[f"{p}{i}" for i in range(40)] for p in ("g", "p")]
    rows = [(i, " ".join(rng.choices(good if i % 2 else poor, k=30)), f"h{i % 4}") for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None, None)], "doc_id long, text string, host string")
    labels = docs.where("doc_id < 200").selectExpr("doc_id", "cast(doc_id % 2 as int) as good")
    judged = site_quality.classify_by_site(docs, labels, F.col("host"), F.lit("/")).where("doc_id between 200 and 399").collect()
    assert sum(r.kept == bool(r.doc_id % 2) for r in judged) >= 195


def test_scores_tell_junk_from_text_with_few_trusted_documents(spark):
    """Made-up words: junk has its own, and only ten of the ordinary texts are trusted."""
    rng = random.Random(3)
    ordinary, junk = [[f"{p}{i}" for i in range(60)] for p in ("w", "j")]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(junk if i % 5 == 0 else ordinary, k=400))) for i in range(300)], "doc_id long, text string")
    trusted = docs.where("doc_id % 5 = 1").orderBy("doc_id").limit(10).select("doc_id")
    judged = {r.doc_id: r.verdict.kept for r in quality_rules.quality_rules(docs, trusted).collect()}
    assert all(kept == (i % 5 > 0) for i, kept in judged.items())


def test_buckets_grow_with_the_corpus(spark):
    size = lambda n: quality_rules.bucket_count(spark.range(n).selectExpr("repeat('x', 1000000) as text"))
    assert size(0) == 1024 and size(1) < size(40) < size(400)


def test_texts_with_very_many_addresses(spark):
    """Invented addresses; the running position must stay exact to the end."""
    text = " ".join(f"é{i} a{i}@b.example" for i in range(20_000))
    found = personal_data.personal_data(spark.createDataFrame([(text,)], "text string")).first()
    assert len(found.base) == 20_000 == len(found.found)
    assert all(text[s.start:s.end] == s.match == f"a{i}@b.example" for i, s in enumerate(found.base))


def test_index_rows_are_stored_in_small_groups(spark):
    """Spark holds a whole row group in memory, and one index row may take megabytes."""
    from pyarrow import dataset

    docs = spark.createDataFrame([(i, f"made up text {i}") for i in range(20)], "doc_id long, text string").coalesce(1)
    index = decontamination.build_index(docs, segment_words=4)
    groups = [g.num_rows for file in dataset.dataset(index.inputFiles()[0].removeprefix("file:")).get_fragments() for g in file.row_groups]
    assert sum(groups) == 20 and max(groups) <= decontamination.SEGMENTS_AT_ONCE
