"""Near-duplicate documents by SimHash and ball hashing.

A fingerprint has 64 bits, each the majority vote of the text's word-shingle
hashes.  Two fingerprints link when at most ``distance`` bits differ.

Comparing all pairs is avoided by meeting in the middle: if two fingerprints
differ in two bits, one flipped bit on each side makes them equal.  So every
fingerprint emits itself and its variants within half the distance, equal
variants meet in one shuffle, and only colliding pairs are verified.  An odd
distance leaves one bit over.  It falls into one of three bit blocks, and
leaving that block out of the variants takes care of it; so variants are made
three times, each time without one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busyard.llm.components import connected_components
from busyard.llm.tables import ROW_KEY, saved, with_row_key

BITS = 64
_BLOCKS = 3
#: Shingle hashes unpacked to bits at once; bounds memory on very long texts.
_CHUNK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text; 0 for a text without words.

    Words are separated by ASCII white space and compare without regard to
    the case of A-Z.  A text shorter than a shingle is one shingle.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    size = min(shingle_words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(size))))
    count = len(tokens) - size + 1
    xxh64 = xxhash.xxh64_intdigest
    hashes = np.fromiter([xxh64(s, 42) for s in shingles], np.dtype("<u8"), count)
    votes = sum(
        np.unpackbits(hashes[i:i + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        for i in range(0, count, _CHUNK)
    )
    return int(np.packbits(2 * votes > count, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (signed long) of every row."""

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def variants(fingerprint: Column, distance: int) -> Column:
    """All keys under which a fingerprint must meet those within ``distance`` bits."""
    edges = [round(i * BITS / _BLOCKS) for i in range(_BLOCKS + 1)]
    left_out = [range(0)] if distance % 2 == 0 else [range(a, b) for a, b in zip(edges, edges[1:])]
    keys = []
    for block in left_out:
        bits = [i for i in range(BITS) if i not in block]
        kept = fingerprint.bitwiseAND(F.lit(_signed(sum(1 << i for i in bits))))
        for flips in range(distance // 2 + 1):
            for chosen in combinations(bits, flips):
                keys.append(kept.bitwiseXOR(F.lit(_signed(sum(1 << i for i in chosen)))))
    return F.array(*keys)


def _close_pairs(distance: int):
    """Verify colliding variants; each task holds one shuffle partition of 16-byte rows."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not columns:
            return
        keys, prints = (np.concatenate(parts) for parts in zip(*columns))
        order = np.argsort(keys, kind="stable")
        keys, prints = keys[order], prints[order]
        # Compare every row with the next one of its key, then with the one
        # after that, and so on while any key has so many rows.
        rows, gap = np.arange(len(keys)), 1
        while len(rows := rows[rows < len(keys) - gap]):
            rows = rows[keys[rows] == keys[rows + gap]]
            a, b = prints[rows], prints[rows + gap]
            close = (np.bitwise_count((a ^ b).view(np.uint64)) <= distance) & (a != b)
            if close.any():
                a, b = a[close], b[close]
                found = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])
            gap += 1

    return pairs


def links(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """Distinct pairs ``(a, b)``, a < b, of fingerprints within ``distance`` bits.

    Equal fingerprints count once, however many documents share them, so a
    large group of copies adds nothing here.
    """
    distinct = fingerprints.select("fingerprint").distinct()
    keyed = distinct.select(F.explode(variants(F.col("fingerprint"), distance)).alias("key"), "fingerprint")
    return keyed.repartition("key").mapInArrow(_close_pairs(distance), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, *, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest ``doc_id`` of the group, for every input row.  Rows without an id
    take part like any other; a group of only such rows has no
    ``component_id``.  A text without words has fingerprint 0 and links like
    any other.
    """
    prints = saved(with_fingerprints(docs, shingle_words), "fingerprints")
    groups = connected_components(links(prints, distance))
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    grouped = firsts.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group")
    )
    named = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    of_print = grouped.join(named, "group").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, *, shingle_words: int = 3, distance: int = 3, row_key: Column | None = None) -> DataFrame:
    """Keep one row of every group, columns unchanged.

    It is the one with the smallest ``doc_id``; rows without an id come last.
    Of rows that share the id, one stays.  ``row_key`` is a key of the rows, if
    they have one.
    """
    rows = with_row_key(docs, row_key)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_KEY).alias("doc_id")
    groups = near_duplicates(rows.select(key, "text"), shingle_words=shingle_words, distance=distance)
    # Few rows go.  Saved, their size is known, and Spark need not shuffle the texts for them.
    dropped = saved(groups.where("doc_id <> component_id").select(f"doc_id.{ROW_KEY}"), "near-duplicates")
    return rows.join(dropped, ROW_KEY, "left_anti").select(docs.columns)
