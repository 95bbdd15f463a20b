"""Remove byte strings that already stand earlier in the corpus.

The corpus is cut into shards, and each shard has a suffix array: the order of
its suffixes, refined by doubling the compared length and re-sorting only
groups that are still tied (Larsson and Sadakane).  Common prefixes of
neighbours in that order (Kasai) show which suffixes share a whole window, and
all but the earliest of them are repeats.

Shards are cut by content (see ``passages``), so equal windows fall in the
same shard.  Only a string so common that its runs fill several shards needs
merging: each shard hands on its sorted windows, and the next one finds its
own among them by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from busyard.llm.passages import SPAN_SCHEMA, eight_bytes, repeated_runs, without_spans

#: Bytes in the grams whose hashes decide where a window goes.
GRAM = 16
#: Bytes cut into runs at once, and bytes in a shard.  Small shards stay in
#: the processor cache, where sorting is several times faster.
SLICE_BYTES = 1 << 21
SHARD_BYTES = 1 << 19
#: Texts walked side by side when common prefixes are computed.
_LANES = 1 << 12


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by at least their first ``depth`` bytes."""
    n = len(text)
    heads = eight_bytes(text)
    order = np.argsort(heads, kind="stable")
    sorted_keys = heads[order]
    compared, tied = 8, np.arange(n)  # places in ``order`` whose group is still open
    rank = np.zeros(n + 1, np.int64)  # a suffix's rank is the first place of its group, from 1
    while True:
        new = np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]]) if len(tied) else np.empty(0, bool)
        first = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))] if len(tied) else tied
        rank[order[tied]] = first + 1
        single = new & np.concatenate([new[1:], [True]]) if len(tied) else new
        tied = tied[~single]
        if compared >= depth or not len(tied):
            return order
        suffixes = order[tied]
        follow = rank[np.minimum(suffixes + compared, n)]
        keys = rank[suffixes] * (n + 1) + follow
        again = np.argsort(keys, kind="stable")
        order[tied], sorted_keys = suffixes[again], keys[again]
        compared *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For every place in ``order``, the bytes shared with the suffix before it, up to ``most``.

    Kasai's walk in text order: moving one byte on shortens the common prefix
    by one at most.  Many stretches of the text are walked at the same time.
    """
    n = len(text)
    heads = np.concatenate([eight_bytes(text), np.zeros(most + 8, np.uint64)])
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    stretch = -(-n // _LANES)
    starts = np.arange(0, n, stretch)
    length = np.zeros(len(starts), np.int64)
    for step in range(stretch):
        at = starts + step
        at = at[at < n]
        length = length[:len(at)]
        # Suffixes that agree to the full depth stand in any order, so after
        # them the bound only holds if both have moved on together.
        together = (before[at] == before[at - 1] + 1) & (before[at - 1] >= 0) if step else np.zeros(len(at), bool)
        length = np.where((length < most) | together, np.maximum(length - 1, 0), 0)
        open_ = np.flatnonzero((before[at] >= 0) & (length < most))
        length[before[at] < 0] = 0
        while len(open_):
            here = at[open_] + length[open_]
            differ = heads[here] ^ heads[before[at[open_]] + length[open_]]
            # Leading equal bytes from the highest bit; without the bit below
            # it, the conversion cannot round up to the next power.
            highest = np.frexp((differ & ~(differ >> np.uint64(1))).astype(np.float64))[1]
            equal = 8 - (highest.astype(np.int64) + 7) // 8
            length[open_] += equal
            open_ = open_[(equal == 8) & (length[open_] < most)]
        length = np.minimum(length, most)
        shared[at] = length
    return shared[order]


def _repeats(text: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Which of the window ``starts`` (ascending) repeat an earlier one of the shard."""
    order = suffix_array(text, window)
    group = np.empty(len(text), np.int64)
    group[order] = np.cumsum(common_prefixes(text, order, window) < window)
    of_start = group[starts]
    first = np.unique(of_start, return_index=True)[1]
    repeat = np.ones(len(starts), bool)
    repeat[first] = False
    return repeat


def _loops(piece: bytes, window: int) -> bool:
    """Whether a run may hold one window twice.

    The gram at the last window's start lies in every window of a run that is
    not too long.  If two windows are equal, it stands in the run twice.
    """
    at = len(piece) - window
    gram = piece[at:at + GRAM]
    return at + GRAM > window or piece.find(gram) != at or piece.find(gram, at + 1) >= 0


def _bytes(texts: list[bytes]) -> tuple[np.ndarray, int, bytes]:
    data = b"".join(texts)
    return eight_bytes(np.frombuffer(data, np.uint8)), 8, data


def _once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted runs without those that a row repeated in the corpus brings again.

    Neither of two equal rows stands earlier, so they must not be compared.
    The spans found for one of them hold for both.
    """
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if last is None else pa.concat_batches([last, batch])
        same = np.logical_and.reduce([c[1:] == c[:-1] for c in (rows.column(i).to_numpy() for i in range(3))])
        fresh = np.ones(rows.num_rows, bool)
        fresh[0] = last is None
        for i in np.flatnonzero(same).tolist():
            fresh[i + 1] = rows.column(4)[i] != rows.column(4)[i + 1]
        last = rows.slice(rows.num_rows - 1)
        yield batch if fresh[-batch.num_rows:].all() else rows.take(pa.array(np.flatnonzero(fresh)))


def _shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows, sorted by key, in shards that end where a key does if they can."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for i in range(0, batch.num_rows, 1000):
            held.append(batch.slice(i, 1000))
            if sum(b.nbytes for b in held) < size:
                continue
            rows = pa.concat_batches(held)
            keys = rows.column(0).to_numpy()
            ends = np.flatnonzero(keys[1:] != keys[:-1])
            cut = int(ends[-1]) + 1 if len(ends) else rows.num_rows
            yield rows.slice(0, cut)
            held = [rows.slice(cut)] if cut < rows.num_rows else []
    if held:
        yield pa.concat_batches(held)


def _windows(text: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """The windows at ``starts`` as fixed-length strings, comparable with each other."""
    view = np.lib.stride_tricks.sliding_window_view(text, window)[starts]
    return np.ascontiguousarray(view).view(f"S{window}").ravel()


def _spans(docs: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"doc_id": docs, "start": starts.astype(np.int32), "stop": stops.astype(np.int32)})


def _find(batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Spans of repeated windows in one shuffle partition."""
    open_key, seen = None, None  # sorted windows of a key that fills more than one shard
    for rows in _shards(_once(batches), shard_bytes):
        keys = rows.column(0).to_numpy()
        same = keys[1:] == keys[:-1]
        alone = ~(np.concatenate([[False], same]) | np.concatenate([same, [False]]))
        wanted = ~alone | rows.column(3).to_numpy(zero_copy_only=False) | (keys == open_key if open_key is not None else False)
        full = len(keys) > 0 and keys[0] == keys[-1]
        if full:
            wanted[:] = True
        rows = rows.take(pa.array(np.flatnonzero(wanted)))
        if not rows.num_rows:
            continue
        keys, docs, at = (rows.column(i).to_numpy() for i in range(3))
        pieces = rows.column(4).to_pylist()
        # A run that equals an earlier one is a repeat as a whole.
        earliest: dict[bytes, int] = {}
        copy = np.array([earliest.setdefault(p, i) != i for i, p in enumerate(pieces)])
        if copy.any():
            stops = at[copy] + np.array([len(p) for p, c in zip(pieces, copy) if c])
            yield _spans(docs[copy], at[copy], stops)
            keys, docs, at = keys[~copy], docs[~copy], at[~copy]
            pieces = [p for p, c in zip(pieces, copy) if not c]
        text = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.array([len(p) for p in pieces])
        offsets, counts = np.cumsum(sizes) - sizes, sizes - window + 1
        row = np.repeat(np.arange(len(sizes)), counts)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = offsets[row] + inner
        repeat = _repeats(text, starts, window)
        if open_key is not None and keys[0] == open_key:
            mine = np.flatnonzero(keys[row] == open_key)
            own = _windows(text, starts[mine], window)
            place = np.minimum(np.searchsorted(seen, own), len(seen) - 1)
            repeat[mine[seen[place] == own]] = True
        else:
            seen = None
        open_key = None
        if full:
            fresh = np.unique(_windows(text, starts[~repeat], window))
            seen = fresh if seen is None else np.union1d(seen, fresh)
            open_key = int(keys[0])
        row, begin = row[repeat], (at[row] + inner)[repeat]
        if len(row):
            new = np.concatenate([[True], (row[1:] != row[:-1]) | (np.diff(begin) != 1)])
            first = np.flatnonzero(new)
            last = np.concatenate([first[1:], [len(row)]]) - 1
            yield _spans(docs[row[first]], begin[first], begin[last] + window)


def repeated_spans(docs: DataFrame, window: int = 100, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``(doc_id, start, stop)``: byte spans whose windows also start earlier.

    Earlier means in a smaller ``doc_id``, or further ahead in the same text.
    A row that occurs several times is one text.
    Spans of one document may overlap.  Rows without an id or a text have none.
    """
    found = repeated_runs(docs, window, GRAM, bytes, _bytes, _loops, SLICE_BYTES, across=False)
    return found.mapInArrow(lambda batches: _find(batches, window, shard_bytes), SPAN_SCHEMA)


def _keep_bytes(text: str | None, spans: list[tuple[int, int]]) -> tuple[str, int, int, int, str]:
    data = (text or "").encode("utf-8", "surrogatepass")
    kept, at = [], 0
    for start, stop in spans:
        kept.append(data[at:start])
        at = stop
    left = b"".join([*kept, data[at:]])
    return left.decode("utf-8", "ignore"), len(data), len(data) - len(left), len(spans), hashlib.sha256(left).hexdigest()


def remove_repeated_bytes(docs: DataFrame, window: int = 100) -> DataFrame:
    """Add ``left``: every text without the byte strings that stand earlier.

    Its fields are ``text`` (a character cut in half is dropped), ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``sha256`` of the
    exact bytes that remain.  Strings are judged on the input, not on what is
    left of it.  A NULL text counts as empty.
    """
    schema = "text string, n_bytes long, n_removed long, n_spans long, sha256 string"
    return without_spans(docs, repeated_spans(docs, window), _keep_bytes, schema)
