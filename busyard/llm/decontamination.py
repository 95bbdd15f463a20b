"""Find benchmark text in training documents with a positional inverted index.

The index is a table with one row per segment: some documents with, for every
term in them, the ascending positions at which it stands.  Documents follow
each other on one axis of positions, with a hole between them that no phrase
can cross.  A phrase is looked up from its rarest term: the term's positions,
shifted by its offset in the phrase, are the candidate starts, and each
further term keeps those it agrees with.  With ``slack``, a term may stand a
few words away from its place, which finds near matches too.

Segments are independent, so a lookup is one scan without a shuffle, and a
stored index serves any number of later benchmarks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busyard.llm.tables import ROW_KEY, saved, with_row_key

#: In lower-cased UTF-8: ASCII letters and digits, and everything beyond ASCII.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Empty positions between documents; more than any slack.
HOLE = 64
#: Words after which a segment is closed; bounds a task's memory.
SEGMENT_WORDS = 1 << 20
#: Segments that a task holds at once, however large its part of the index is.
SEGMENTS_AT_ONCE = 2
#: Benchmark words looked up in one scan; a larger benchmark takes several.
BLOCK_WORDS = 1 << 20

_INDEX_SCHEMA = "doc_ids array<{}>, lengths array<int>, terms array<binary>, counts array<int>, positions binary"


def terms(text: str | None) -> list[bytes]:
    return TERM.findall((text or "").encode("utf-8", "surrogatepass").lower())


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths[:-1] + HOLE)]).astype(np.int64)


def _segment(doc_ids: list, id_type: pa.DataType, lengths: list[int], tokens: list[bytes]) -> pa.RecordBatch:
    sizes = np.array(lengths, dtype=np.int64)
    first_token = np.cumsum(sizes) - sizes
    positions = np.arange(len(tokens)) + np.repeat(_starts(sizes) - first_token, sizes)
    coded = pa.array(tokens, pa.binary()).dictionary_encode()
    codes = coded.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    row = {
        "doc_ids": doc_ids,
        "lengths": lengths,
        "terms": coded.dictionary.to_pylist(),
        "counts": np.bincount(codes, minlength=len(coded.dictionary)).tolist(),
        "positions": positions[order].astype("<i4").tobytes(),
    }
    schema = pa.schema({
        "doc_ids": pa.list_(id_type), "lengths": pa.list_(pa.int32()), "terms": pa.list_(pa.binary()),
        "counts": pa.list_(pa.int32()), "positions": pa.binary(),
    })
    return pa.RecordBatch.from_pylist([row], schema)


def build_index(docs: DataFrame, segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """Store the postings of every term of every text; NULL texts have none.

    ``doc_id`` may have any type; NULL ids are kept like others.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, tokens = [], [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = terms(text.as_py())
                ids.append(doc_id)
                lengths.append(len(found))
                tokens += found
                if len(tokens) >= segment_words:
                    yield _segment(ids, batch.schema.field(0).type, lengths, tokens)
                    ids, lengths, tokens = [], [], []
        if ids:
            yield _segment(ids, batch.schema.field(0).type, lengths, tokens)

    postings = docs.select("doc_id", "text").mapInArrow(segments, _INDEX_SCHEMA.format(dict(docs.dtypes)["doc_id"]))
    return saved(postings, "postings", rows_at_once=SEGMENTS_AT_ONCE)


def _find(phrase: np.ndarray, first: np.ndarray, counts: np.ndarray, positions: np.ndarray, slack: int) -> np.ndarray:
    """Starts of ``phrase`` (term codes of the segment), from its rarest term on."""
    starts = None
    for offset in np.argsort(counts[phrase], kind="stable"):
        code = phrase[offset]
        posting = positions[first[code]:first[code] + counts[code]]
        if starts is None:
            around = np.arange(-slack, slack + 1)
            starts = np.unique(posting[:, None] - offset + around) if slack else posting - offset
        else:
            nearest = np.searchsorted(posting, starts + offset - slack)
            inside = nearest < len(posting)
            starts = starts[inside]
            starts = starts[posting[nearest[inside]] <= starts + offset + slack]
        if not len(starts):
            break
    return starts


def _lookup(items: list[tuple[str, list[bytes]]], window: int, slack: int):
    """Search function over index segments for a bounded block of benchmark items."""
    vocabulary = pa.array(sorted({t for _, words in items for t in words}), pa.binary())
    codes = {t: i for i, t in enumerate(vocabulary.to_pylist())}
    phrases = []
    for item_id, words in items:
        coded = np.array([codes[t] for t in words])
        phrases.append((item_id, np.lib.stride_tricks.sliding_window_view(coded, min(window, len(coded)))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                lengths = row["lengths"].values.to_numpy().astype(np.int64)
                counts = row["counts"].values.to_numpy()
                positions = np.frombuffer(row["positions"].as_py(), "<i4").astype(np.int64)
                first, starts = np.cumsum(counts) - counts, _starts(lengths)
                here = pc.fill_null(pc.index_in(vocabulary, value_set=row["terms"].values), -1).to_numpy()
                out = []
                for item_id, windows in phrases:
                    local = here[windows]
                    hits = [
                        (found[:, None] + np.arange(windows.shape[1])).ravel()
                        for phrase in local[(local >= 0).all(axis=1)]
                        if len(found := _find(phrase, first, counts, positions, slack))
                    ]
                    if not hits:
                        continue
                    at = np.unique(np.concatenate(hits))
                    doc = np.searchsorted(starts, at, side="right") - 1
                    at -= starts[doc]
                    inside = (at >= 0) & (at < lengths[doc])
                    doc, at = doc[inside], at[inside]
                    for k in np.unique(doc):
                        out.append({"doc_id": row["doc_ids"].values[int(k)].as_py(), "item_id": item_id, "hits": at[doc == k].tolist()})
                id_type = batch.schema.field("doc_ids").type.value_type
                yield pa.RecordBatch.from_pylist(out, pa.schema({"doc_id": id_type, "item_id": pa.string(), "hits": pa.list_(pa.int32())}))

    return search


def matches(index: DataFrame, benchmark: DataFrame, *, window: int = 10, slack: int = 0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Which words of which document repeat which benchmark item.

    Every run of ``window`` words of an item is looked up; a shorter item is
    one run.  ``slack`` 0 finds exact phrases; otherwise every word may stand
    up to ``slack`` words from its place.  Returns ``doc_id``, ``item_id``
    (string) and ``hits``, the indexes of the matched words in the document.
    Items without words or without an id match nothing.

    Benchmark items are shipped to the tasks in blocks of about
    ``block_words`` words, one scan of the index each.
    """
    if slack >= HOLE:
        raise ValueError(f"slack must be below {HOLE}")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null and text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // (6 * block_words)))
    id_type, found = index.schema["doc_ids"].dataType.elementType.simpleString(), None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        held = [(r.item_id, words) for r in rows if (words := terms(r.text))]
        part = index.mapInArrow(_lookup(held, window, slack), f"doc_id {id_type}, item_id string, hits array<int>")
        found = part if found is None else found.unionByName(part)
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, *, window: int = 10, slack: int = 0) -> DataFrame:
    """Per document, how much of it repeats the benchmark.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any match),
    ``item_ids`` (sorted strings) and ``contaminated``.  Rows that share a
    ``doc_id`` give one row.
    """
    index = build_index(docs)
    lengths = index.select(F.explode(F.arrays_zip("doc_ids", "lengths")).alias("d")).groupBy(F.col("d.doc_ids").alias("doc_id")).agg(
        F.max("d.lengths").cast("long").alias("n_words")
    )
    found = matches(index, benchmark, window=window, slack=slack).groupBy("doc_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return lengths.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, slack: int = 0, row_key: Column | None = None
) -> DataFrame:
    """The documents that share no phrase with the benchmark, columns unchanged.

    Each row is judged by its own text, also without an id or with the id of
    another row.  ``row_key`` is a key of the rows, if they have one.
    """
    rows = with_row_key(docs, row_key)
    index = build_index(rows.select(F.col(ROW_KEY).alias("doc_id"), "text"))
    found = matches(index, benchmark, window=window, slack=slack).select(F.col("doc_id").alias(ROW_KEY)).distinct()
    return rows.join(saved(found, "contaminated"), ROW_KEY, "left_anti").select(docs.columns)
