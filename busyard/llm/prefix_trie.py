"""The tree of shared conversation beginnings, built with z-fast tries.

A node stands for a sequence of turns with which conversations begin.  Turns
are known by digests, and a beginning by the digest chained over its turns, so
two equal keys mean two equal beginnings.

Every task keeps a z-fast trie of the conversations it reads: chains of turns
without a branch are one compacted node, found in a hash table under the
beginning whose depth is the two-fattest of the chain.  A conversation's exit
node is located by a fat binary search over its depths, and the conversation
is inserted there.  Then the chains are expanded to one row per depth, and
rows of one beginning from all tasks are added up.  A beginning that a third
of all conversations share leaves each task as one row.

Sums over subtrees need no walk over the tree.  Each node belongs to its
smallest conversation, and what a conversation owns is the lower end of its
path.  So a subtree's distinct turns and its leaves are sums over the
conversations that pass through its top.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busyard.llm.tables import saved

ROOT = b""
#: Turns held by a task's trie before it is written out and begun anew.
TRIE_TURNS = 1 << 21

_PATHS = pa.schema({"conv_id": pa.int64(), "keys": pa.list_(pa.binary()), "before": pa.list_(pa.int64())})
_NODES = pa.schema({
    "key": pa.binary(), "parent": pa.binary(), "depth": pa.int64(), "chars": pa.int64(), "conv_id": pa.int64(), "n_convs": pa.int64(),
})


def two_fattest(low: int, high: int) -> int:
    """The number in ``(low, high]`` that the largest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class ZFastTrie:
    """Compacted trie over key paths; ``path[d]`` is the key of depth d, from the root's on."""

    def __init__(self) -> None:
        self.size = 0
        self.extent, self.parent = [0], [-1]
        self.path: list[tuple[list[bytes], list[int]]] = [([ROOT], [0, 0])]
        self.count, self.least = [0], [None]
        self.handles: dict[bytes, int] = {}
        self.edges: dict[bytes, int] = {}

    def insert(self, path: list[bytes], before: list[int], count: int, least: int) -> None:
        node, below = self._locate(path)
        if below is not None:
            shared = self._shared(path, node, below)
            node = below if shared == self.extent[below] else self._split(below, shared)
        if self.extent[node] < len(path) - 1:
            node = self._add(len(path) - 1, node, (path, before))
            self.size += len(path)
        self.count[node] += count
        self.least[node] = least if self.least[node] is None else min(self.least[node], least)

    def _locate(self, path: list[bytes]) -> tuple[int, int | None]:
        """The deepest node whose whole extent begins ``path``, and the node in whose chain the path exits."""
        low, high, node = 0, len(path) - 1, 0
        while low < high:
            at = two_fattest(low, high)
            found = self.handles.get(path[at])
            if found is None:
                high = at - 1
            elif (depth := self.extent[found]) < len(path) and self.path[found][0][depth] == path[depth]:
                low, node = depth, found
            else:
                return self.parent[found], found
        return node, self.edges.get(path[low + 1]) if low + 1 < len(path) else None

    def _shared(self, path: list[bytes], node: int, below: int) -> int:
        """Depth to which ``path`` follows the chain of ``below``."""
        other = self.path[below][0]
        low, high = self.extent[node] + 1, min(self.extent[below], len(path) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if other[middle] == path[middle] else (low, middle - 1)
        return low

    def _add(self, extent: int, parent: int, path: tuple[list[bytes], list[int]]) -> int:
        self.extent.append(extent)
        self.parent.append(parent)
        self.path.append(path)
        self.count.append(0)
        self.least.append(None)
        self._link(len(self.extent) - 1)
        return len(self.extent) - 1

    def _link(self, node: int) -> None:
        above, keys = self.extent[self.parent[node]], self.path[node][0]
        self.handles[keys[two_fattest(above, self.extent[node])]] = node
        self.edges[keys[above + 1]] = node

    def _split(self, node: int, depth: int) -> int:
        above = self.parent[node]
        del self.handles[self.path[node][0][two_fattest(self.extent[above], self.extent[node])]]
        upper = self._add(depth, above, self.path[node])
        self.parent[node] = upper
        self._link(node)
        return upper

    def expand(self) -> Iterator[tuple[bytes, bytes | None, int, int, int, int]]:
        """One row per beginning: key, parent's key, depth, characters of its last turn, least conversation, conversations."""
        for node in sorted(range(len(self.extent)), key=self.extent.__getitem__, reverse=True):
            count, least, above = self.count[node], self.least[node], self.parent[node]
            keys, before = self.path[node]
            if above < 0:
                yield ROOT, None, 0, 0, least, count
                return
            self.count[above] += count
            self.least[above] = least if self.least[above] is None else min(self.least[above], least)
            for d in range(self.extent[above] + 1, self.extent[node] + 1):
                yield keys[d], keys[d - 1], d, before[d + 1] - before[d], least, count


def conversation_paths(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Each conversation as the keys of its beginnings, saved.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns follow
    by ``turn``, NULL first; those with the same number follow in a fixed
    order, and repeated rows are repeated turns.  NULL roles and texts are
    empty.  Rows without a ``conv_id`` belong to no conversation.  ``conv_ids``
    may name conversations that have no turns.

    Returns ``conv_id``, ``keys`` (by depth, from the root's) and ``before``
    (characters above each depth; one more than the keys).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    steps = turns.where("conv_id is not null").select("conv_id", F.struct("turn", digest.alias("digest"), F.length(text).alias("chars")).alias("step"))
    grouped = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    if conv_ids is not None:
        known = conv_ids.select("conv_id").where("conv_id is not null").distinct()
        grouped = known.join(grouped, "conv_id", "left")

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, before = [], []
            for digests, chars in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                path, above = [ROOT], [0, 0]
                for digest, length in zip(digests or (), chars or ()):
                    path.append(blake2b(path[-1] + digest, digest_size=16).digest())
                    above.append(above[-1] + length)
                keys.append(path)
                before.append(above)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, _PATHS.field(1).type), pa.array(before, _PATHS.field(2).type)], schema=_PATHS)

    listed = grouped.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("steps.digest"), F.col("steps.chars"))
    return saved(listed.mapInArrow(chain, "conv_id long, keys array<binary>, before array<long>"), "conversation-paths")


def _beginnings(paths: DataFrame, trie_turns: int) -> DataFrame:
    """Every beginning with its number of conversations and the least of them."""

    def tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = ZFastTrie()
        for batch in batches:
            ends: dict[bytes, list] = {}
            for conv_id, path, before in zip(*(column.to_pylist() for column in batch.columns)):
                same = ends.setdefault(path[-1], [path, before, 0, conv_id])
                same[2], same[3] = same[2] + 1, min(same[3], conv_id)
            for path, before, count, least in ends.values():
                trie.insert(path, before, count, least)
            if trie.size >= trie_turns:
                yield rows(trie)
                trie = ZFastTrie()
        if trie.count[0] or len(trie.extent) > 1:
            yield rows(trie)

    def rows(trie: ZFastTrie) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*trie.expand()), _NODES)], schema=_NODES)

    local = paths.select("conv_id", "keys", "before").mapInArrow(
        tries, "key binary, parent binary, depth long, chars long, conv_id long, n_convs long"
    )
    return local.groupBy("key", "parent", "depth", "chars").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))


def prefix_trie(paths: DataFrame, *, trie_turns: int = TRIE_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``paths``.

    Returns ``key`` and, for every node: ``conv_id``, its smallest
    conversation; ``depth``, its turns; ``parent_conv_id``; ``n_convs`` that
    begin with it; ``n_children``; ``n_leaves``, the nodes without children in
    its subtree; and ``saved_chars``, the characters that its subtree stores
    once instead of once per conversation.  The root has depth 0 and no
    parent.  Without conversations there are no nodes.
    """
    nodes = saved(_beginnings(paths, trie_turns), "beginnings")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, "key", "left").fillna(0, ["n_children"]), "beginnings-with-children")
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))

    # What a conversation adds to each node that it passes: its turns from there
    # down to the first one of its own, and its leaf.
    above_own = F.get("before", F.coalesce(F.col("top"), F.size("keys")).cast("int"))
    part = F.zip_with(
        "keys", F.slice("before", F.lit(1), F.size("keys")),
        lambda key, before: F.struct(key.alias("key"), F.greatest(F.col("own") - before, F.lit(0)).alias("saved")),
    )
    passed = (
        paths.join(owned, "conv_id", "left").withColumn("own", above_own)
        .select(F.explode(part).alias("node"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
        .groupBy("node.key").agg(F.sum("leaf").alias("n_leaves"), F.sum("node.saved").alias("saved_chars"))
    )
    parents = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(passed, "key").join(parents, "parent", "left").select(
        "key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"
    )
