"""Conversation and archive operators against plain Python; all turns and pages are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from busyard.llm import conversation_repair, prefix_trie, warc
from busyard.llm.digests import sha256_in_order

TURNS = "conv_id long, turn long, role string, text string, score string"


def _conversations() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(4)
    talks: dict[int, list[tuple[str, str]]] = {i: [] for i in range(3)}
    for i in range(3, 90):
        start = talks[rng.randrange(i)]
        talks[i] = start[: rng.randint(0, 40)] + [(rng.choice("uas"), rng.choice(["", "é", "yes", "no way"])) for _ in range(rng.choice([0, 0, 1, 2, 30]))]
    return talks


def _nodes(talks: dict[int, list]) -> dict[tuple[int, int], tuple]:
    members: dict[tuple, list[int]] = {}
    for i, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(tuple(talk[:d]), []).append(i)
    children = {key: sum(len(k) == len(key) + 1 and k[:-1] == key for k in members) for key in members}
    out = {}
    for key, who in members.items():
        below = [k for k in members if k[: len(key)] == key]
        saved = sum((len(members[k]) - 1) * len(k[-1][1]) for k in below if k)
        parent = min(members[key[:-1]]) if key else None
        out[min(who), len(key)] = (parent, len(who), children[key], sum(not children[k] for k in below), saved)
    return out


@pytest.mark.parametrize("trie_turns", [1, prefix_trie.TRIE_TURNS])
def test_trie_matches_every_beginning(spark, trie_turns):
    talks = _conversations()
    rows = [(i, n, role, text, "x") for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    paths = prefix_trie.conversation_paths(spark.createDataFrame(rows, TURNS).repartition(3), ids)
    found = prefix_trie.prefix_trie(paths, trie_turns=trie_turns).collect()
    assert {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars) for r in found} == _nodes(talks)
    assert len(found) == len(_nodes(talks))


def test_trie_of_odd_rows(spark):
    rows = [(None, 0, "user", "lost", None), (1, None, None, None, None), (1, 2, "user", "b", None), (2, 0, "", "", None), (2, 0, "", "", None)]
    found = prefix_trie.prefix_trie(prefix_trie.conversation_paths(spark.createDataFrame(rows, TURNS))).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in found) == [(1, 0, 2), (1, 1, 2), (1, 2, 1), (2, 2, 1)]
    nothing = prefix_trie.conversation_paths(spark.createDataFrame([], TURNS))
    assert prefix_trie.prefix_trie(nothing).count() == 0


def test_digests_follow_the_order(spark):
    rows = spark.range(5000).selectExpr("id", "id % 3 as g").where("g < 2").repartition(4)
    found = {r.g: r.sha256 for r in sha256_in_order(rows, "g", ["id"], F.col("id"), ",").collect()}
    assert found == {g: sha256(",".join(map(str, range(g, 5000, 3))).encode()).hexdigest() for g in (0, 1)}


def _cheapest(initials: str, faults: list[int]) -> tuple[int, str]:
    """Least cost and audit text over all edits with up to two inserts in a row."""
    inserts = [(), ("u",), ("a",), ("u", "a"), ("a", "u")]
    options = []
    for initial, fault in zip(initials, faults):
        extra = 3 * (fault == conversation_repair.TRUNCATED)
        kept = [] if fault in (1, 2) else [("K", initial, extra), ("R", "u", 3 + extra), ("R", "a", 3 + extra)]
        options.append([("D", "", 4), *kept])
    best = None
    for picked in itertools.product(*options):
        for gaps in itertools.product(inserts, repeat=len(initials) + 1):
            roles, audit, cost = "", "", 0
            for gap, edit in itertools.zip_longest(gaps, picked):
                roles, audit, cost = roles + "".join(gap), audit + "I" * len(gap), cost + 3 * len(gap)
                if edit:
                    roles, audit, cost = roles + edit[1], audit + edit[0], cost + edit[2]
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_edits_are_cheapest_and_least():
    rng = random.Random(2)
    cases = [("", []), *(("".join(rng.choices("usa-", k=n)), rng.choices([0, 0, 0, 1, 2, 3], k=n)) for n in (1, 2, 3, 4) for _ in range(12 if n < 4 else 4))]
    for initials, faults in cases:
        cost, edits = conversation_repair.cheapest_edits(initials, faults)
        assert (cost, "".join(e[0] for e in edits)) == _cheapest(initials, faults), (initials, faults)


def test_long_conversations_cross_blocks():
    rng = random.Random(6)
    initials = "".join(rng.choices("uas", k=500))
    cost, edits = conversation_repair.cheapest_edits(initials, [0] * 500)
    price = {"K": 0, "R": 3, "D": 4, "I": 3}
    roles = "".join(role[0] if role else initials[at] for kind, at, role in edits if kind != "D")
    assert re.fullmatch("(s?(ua)+)?", roles) and cost == sum(price[e[0]] for e in edits)
    assert [e[1] for e in edits if e[0] != "I"] == list(range(500))


def test_repair_of_odd_rows(spark):
    rows = [
        (1, None, "user", "Hi.", None), (1, 4, "user", "Hi.", None), (1, 7, "user", " \n", None), (1, 7, "assistant", "and", None),
        (None, 1, None, None, None), (3, 0, "system", "Be kind. \n", None),
    ]
    turns = conversation_repair.numbered_turns(spark.createDataFrame(rows, TURNS).repartition(2))
    plans = conversation_repair.plan_repairs(turns)
    found = {r.conv_id: r for r in plans.collect()}
    counts = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, "".join(e.kind for e in r.edits))
    assert counts(found[1]) == (2, 1, 1, 1, 1, 11, "KDKD")
    assert counts(found[None]) == (0, 1, 0, 0, 0, 4, "D") and counts(found[3]) == (0, 0, 0, 0, 0, 4, "D")
    mended = conversation_repair.repaired_turns(turns, plans).orderBy("place").collect()
    assert {r.conv_id for r in mended} == {1} and [(r.role, r.text) for r in mended] == [("user", "Hi."), ("assistant", "and")]
    empty = conversation_repair.numbered_turns(spark.createDataFrame([], TURNS))
    assert conversation_repair.plan_repairs(empty).count() == 0


def test_archives_return_every_payload(spark, scratch):
    tricky = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n" * 3
    rows = [
        (1, "http://a.example/x?y#z", "é" * 80), (2, None, "é" * 80), (3, "http://a.example", None), (4, "bad\r\nurl", tricky), (5, "", "short"),
        (6, "", "short"), (None, "http://b.example/", "é" * 80), (7, "http://c.example/", tricky), (7, "http://c.example/", tricky), (8, "", "\r\n"),
        (9, "", "line\n" * 30_000),
    ]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "capture_id long, url string, payload string, type string").repartition(3)
    warc.write_captures(pages, f"{scratch}/archive", date="2024-01-01T00:00:00Z")
    records = warc.read_records(spark, f"{scratch}/archive")
    assert records.count() == 3 * len(rows)
    found = warc.assemble_captures(records).collect()
    assert len(found) == len(rows) and all(r.requests and r.metadata for r in found)
    text = {i: (t or "").encode() for i, _, t in rows}
    for r in found:
        i = warc_id(r.capture.record_id)
        assert (r.capture.payload_bytes, r.capture.payload_digest) == (len(text[i]), sha256(text[i]).hexdigest())
        assert r.capture.type == ("revisit" if i in (2, 7) else "response")
        assert r.capture.payload == (b"" if i in (2, 7) else text[i])
    refers = {warc_id(r.capture.record_id): r.capture.refers_to for r in found if r.capture.refers_to}
    assert {i: warc_id(to) for i, to in refers.items()} == {2: 1, 7: 4}


def warc_id(record: str) -> int | None:
    number = record.split(":")[2]
    return int(number) if number else None


def test_links_on_either_side(spark):
    fields = "record_id string, type string, concurrent_to array<string>"
    rows = [("a", "response", ["b"]), ("b", "request", None), ("c", "metadata", ["a"]), ("d", "metadata", ["a"]), ("e", "request", []), ("f", "resource", [])]
    found = warc.assemble_captures(spark.createDataFrame(rows, fields)).collect()
    ids = sorted((r.capture.record_id if r.capture else "", [q.record_id for q in r.requests or []], [m.record_id for m in r.metadata or []]) for r in found)
    assert ids == [("", ["e"], []), ("a", ["b"], ["c", "d"]), ("f", [], [])]


def test_cut_off_archives_raise():
    cutter = warc.RecordCutter()
    assert list(cutter.feed(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc")) == []
    with pytest.raises(ValueError):
        cutter.close()
