"""Bring equal passages of a corpus together without comparing documents.

A window is a fixed number of consecutive units (words or bytes).  Its key is
the least hash among the short grams inside it, so equal windows have equal
keys wherever they stand, and neighbouring windows mostly share theirs.  A run
of windows with one key travels as one piece of text; after a shuffle on the
key, every set of equal windows lies in one place.

Most keys stand in one place only.  So the keys travel first, without text,
and only runs whose key comes back follow with theirs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: One run: its windows start at unit ``at`` and the following ones of ``doc_id``.
#: ``loops`` marks a run that may hold one window twice.
RUN_SCHEMA = "key long, doc_id long, at int, loops boolean, piece binary"
SPAN_SCHEMA = "doc_id long, start int, stop int"


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x += b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(29)
    return x


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one big-endian number; zeros past the end."""
    padded = np.concatenate([data, np.zeros(15, np.uint8)])
    out = np.empty(len(data) + 8, np.uint64)
    for i in range(8):
        part = padded[i:i + (len(data) + 7 - i) // 8 * 8].view(">u8")
        out[i:i + 8 * len(part):8] = part
    return out[:len(data)]


def runs(units: np.ndarray, lengths: np.ndarray, window: int, gram: int, covered: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut all windows of some documents into runs with one key.

    ``units`` holds the documents' hashed units back to back, each already with
    the ones after it up to ``covered``; ``gram`` is a power of two.  Returns each run's key and its first and last window start.
    """
    n = len(units) - window + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    least, size = units[:len(units) - covered + 1], covered
    while size < gram:
        least, size = _mixed(least[:-size], least[size:]), 2 * size
    width, size = window - gram + 1, 1
    while size < width:  # least hash of ever longer stretches of grams
        step = min(size, width - size)
        least, size = np.minimum(least[:-step], least[step:]), size + step
    stops = np.cumsum(lengths)
    valid = np.ones(n, dtype=bool)
    for back in range(1, window):  # windows that would reach into the next document
        late = stops - back
        valid[late[(late >= 0) & (late < n) & (late >= stops - lengths)]] = False
    starts = np.flatnonzero(valid)
    if not len(starts):
        return np.empty(0, np.int64), starts, starts
    keys = least[starts]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (np.diff(starts) != 1)])
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [len(starts)]]) - 1
    return keys[first].view(np.int64), starts[first], starts[last]


def _cut(batches: Iterator[pa.RecordBatch], window: int, gram: int, split: Callable, join: Callable, loops: Callable | None, slice_units: int) -> Iterator[pa.RecordBatch]:
    """Runs of every text.  With a third input column, only runs with one of its keys, and their text."""

    def emit(ids: list[int], texts: list, wanted: list[np.ndarray] | None) -> pa.RecordBatch:
        lengths = np.array([len(t) for t in texts])
        units, covered, data = join(texts)
        keys, first, last = runs(units, lengths, window, gram, covered)
        if wanted is not None:
            chosen = np.isin(keys, np.concatenate(wanted))
            keys, first, last = keys[chosen], first[chosen], last[chosen]
        stops = np.cumsum(lengths)
        doc = np.searchsorted(stops, first, side="right")
        spans = zip(first.tolist(), (last + window).tolist())
        columns = {
            "key": pa.array(keys), "doc_id": pa.array(np.array(ids, dtype=np.int64)[doc]),
            "at": pa.array((first - (stops - lengths)[doc]).astype(np.int32)),
        }
        if wanted is None and loops is None:
            columns["loops"] = pa.array(np.zeros(len(keys), bool))
            return pa.RecordBatch.from_pydict(columns)
        pieces = [data[a:b] for a, b in spans]
        columns["loops"] = pa.array([loops(p, window) if loops else False for p in pieces], pa.bool_())
        if wanted is not None:
            columns["piece"] = pa.array([p if isinstance(p, bytes) else b" ".join(p) for p in pieces], pa.binary())
        return pa.RecordBatch.from_pydict(columns)

    for batch in batches:
        ids, texts, wanted, held = [], [], [], 0
        choosing = batch.num_columns == 3
        for i, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
            keys = batch.column(2)[i].values if choosing else None
            if doc_id is None or not text.is_valid or (choosing and keys is None):
                continue
            units = split(text.as_py().encode("utf-8", "surrogatepass"))
            if len(units) < window:
                continue
            ids.append(doc_id)
            texts.append(units)
            if choosing:
                wanted.append(keys.to_numpy())
            held += len(units)
            if held >= slice_units:
                yield emit(ids, texts, wanted if choosing else None)
                ids, texts, wanted, held = [], [], [], 0
        if ids:
            yield emit(ids, texts, wanted if choosing else None)


def repeated_runs(docs: DataFrame, window: int, gram: int, split: Callable, join: Callable, loops: Callable | None, slice_units: int, *, across: bool) -> DataFrame:
    """Runs whose key stands in another run too, sorted by key and document within partitions.

    ``split`` turns a text's UTF-8 bytes into its units, ``join`` some split
    texts into hashed units, how many units each hash covers, and a sequence to
    take pieces from.  With
    ``across``, only keys of several documents count; otherwise also those of
    one, and runs that ``loops``.  Rows without an id or a text have no runs.
    """
    texts = docs.select("doc_id", "text")
    cut = lambda batches: _cut(batches, window, gram, split, join, loops, slice_units)
    keys = texts.mapInArrow(cut, RUN_SCHEMA.rpartition(",")[0]).select("key", "doc_id", "loops")
    equal = Window.partitionBy("key")
    if across:
        back = keys.withColumn("_back", F.min("doc_id").over(equal) < F.max("doc_id").over(equal))
    else:
        back = keys.withColumn("_back", (F.count("*").over(equal) > 1) | F.col("loops"))
    wanted = back.where("_back").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    # A left join on all texts, as in ``without_spans``: Spark shuffles them once for both.
    pieces = texts.join(wanted, "doc_id", "left").select("doc_id", "text", "keys").mapInArrow(cut, RUN_SCHEMA)
    return pieces.repartition("key").sortWithinPartitions("key", "doc_id", "at", "piece")


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open spans as maximal runs."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def without_spans(docs: DataFrame, spans: DataFrame, cut, schema: str) -> DataFrame:
    """Add ``cut(text, spans)`` to every document as the struct ``left``.

    A document's spans are at most as many as its windows, so they fit beside
    its text.
    """

    @F.pandas_udf(schema)
    def left(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = [cut(t, merged([(s["start"], s["stop"]) for s in f]) if f is not None else []) for t, f in zip(texts, found)]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

    held = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("_spans"))
    return docs.join(held, "doc_id", "left").withColumn("left", left("text", "_spans")).drop("_spans")
