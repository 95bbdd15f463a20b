"""Remove word passages that an earlier document already has.

Reference text is held in suffix automata.  A document streamed past one
yields matching statistics: at every word, how many words up to it stand
somewhere in the reference in the same order.  Where the count reaches the
threshold, those words are a repeat.

One automaton of the whole corpus would not fit in a task, and sending every
document past every part of it would take time with the square of the corpus.
So documents are first cut into runs of windows that must meet (see
``passages``).  The runs of one key, in document order, are at once the
reference and the stream: each document is matched with the automaton of the
earlier ones and then added to it.  Copies add no states, so a passage that
very many documents share stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from busyard.llm.passages import SPAN_SCHEMA, repeated_runs, without_spans

#: Words in the grams whose hashes decide where a window goes.
GRAM = 4
#: Words hashed at once; bounds a task's memory.
SLICE_WORDS = 1 << 20


class SuffixAutomaton:
    """All factors of the sequences added so far."""

    def __init__(self) -> None:
        self.edges: list[dict[bytes, int]] = [{}]
        self.suffix = [-1]
        self.length = [0]

    def _state(self, edges: dict[bytes, int], suffix: int, length: int) -> int:
        self.edges.append(edges)
        self.suffix.append(suffix)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, parent: int, word: bytes, target: int) -> int:
        """The state for exactly ``parent`` + ``word``, split off from ``target`` if longer."""
        if self.length[target] == self.length[parent] + 1:
            return target
        copy = self._state(dict(self.edges[target]), self.suffix[target], self.length[parent] + 1)
        self.suffix[target] = copy
        while parent >= 0 and self.edges[parent].get(word) == target:
            self.edges[parent][word] = copy
            parent = self.suffix[parent]
        return copy

    def add(self, sequence: list[bytes]) -> None:
        last = 0
        for word in sequence:
            known = self.edges[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
                continue
            new, parent = self._state({}, 0, self.length[last] + 1), last
            while parent >= 0 and word not in self.edges[parent]:
                self.edges[parent][word] = new
                parent = self.suffix[parent]
            if parent >= 0:
                self.suffix[new] = self._split(parent, word, self.edges[parent][word])
            last = new

    def matching_statistics(self, sequence: list[bytes]) -> list[int]:
        """For every word, the length of the longest known factor that ends there."""
        state, matched, out = 0, 0, []
        for word in sequence:
            while state and word not in self.edges[state]:
                state = self.suffix[state]
                matched = self.length[state]
            if word in self.edges[state]:
                state, matched = self.edges[state][word], matched + 1
            out.append(matched)
        return out


def _hashed(texts: list[list[bytes]]) -> tuple[np.ndarray, int, list[bytes]]:
    """One hash per word of all texts, and the words."""
    tokens = [w for words in texts for w in words]
    coded = pa.array(tokens, pa.binary()).dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], dtype=np.uint64)
    return hashes[coded.indices.to_numpy()], 1, tokens


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int, bool, bytes]]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _match(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Stream the runs of each key past the automaton of the earlier documents."""
    ids, starts, stops = [], [], []
    for _, group in groupby(_rows(batches), key=lambda row: row[0]):
        reference, empty = SuffixAutomaton(), True
        for doc_id, rows in groupby(group, key=lambda row: row[1]):
            fresh = []
            for _, _, at, _, piece in rows:
                words = piece.split(b" ")
                known = [] if empty else [i for i, n in enumerate(reference.matching_statistics(words)) if n >= window]
                for i in known:
                    if starts and ids[-1] == doc_id and stops[-1] == at + i:
                        stops[-1] += 1
                    else:
                        ids.append(doc_id)
                        starts.append(at + i + 1 - window)
                        stops.append(at + i + 1)
                if len(known) < len(words) - window + 1:
                    fresh.append(words)
            for words in fresh:
                reference.add(words)
                empty = False
        if len(ids) >= 10_000:
            yield pa.RecordBatch.from_pydict({"doc_id": ids, "start": pa.array(starts, pa.int32()), "stop": pa.array(stops, pa.int32())})
            ids, starts, stops = [], [], []
    if ids:
        yield pa.RecordBatch.from_pydict({"doc_id": ids, "start": pa.array(starts, pa.int32()), "stop": pa.array(stops, pa.int32())})


def repeated_spans(docs: DataFrame, window: int = 13) -> DataFrame:
    """``(doc_id, start, stop)``: word spans whose windows a smaller ``doc_id`` also has.

    Spans of one document may overlap.  Rows without an id or a text have none.
    """
    found = repeated_runs(docs, window, GRAM, bytes.split, _hashed, None, SLICE_WORDS, across=True)
    return found.mapInArrow(lambda batches: _match(batches, window), SPAN_SCHEMA)


def _keep_words(text: str | None, spans: list[tuple[int, int]]) -> tuple[str, int, int]:
    words = (text or "").encode("utf-8", "surrogatepass").split()
    kept, at = [], 0
    for start, stop in spans:
        kept += words[at:start]
        at = stop
    kept += words[at:]
    return b" ".join(kept).decode("utf-8", "surrogatepass"), len(words), len(words) - len(kept)


def remove_repeated_words(docs: DataFrame, window: int = 13) -> DataFrame:
    """Add ``left``: every text without the passages that earlier documents have.

    Its fields are ``text`` (the kept words with one space between them),
    ``n_words`` and ``n_removed``.  Windows are judged on the input, not on
    what is left of it.  A NULL text counts as empty.
    """
    return without_spans(docs, repeated_spans(docs, window), _keep_words, "text string, n_words long, n_removed long")
