"""Cut a corpus into shards along a Hilbert curve through its metadata.

Rows near each other on the curve are near in every dimension, so each shard
covers a small box of the metadata and a reader that filters on any of the
dimensions can skip most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busyard.llm.tables import ROW_KEY, saved, with_row_key

#: Cells per dimension, as a power of two.
CELL_BITS = 5
#: Documents that ``sharded_documents`` keeps together in one output file, at most.
FILE_ROWS = 50_000


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Distance along the Hilbert curve of points ``cells[n, d]`` with ``bits`` bits each."""
    x = cells.T.astype(np.int64).copy()
    top = 1 << (bits - 1)
    level = top
    while level > 1:  # turn and mirror the sub-cubes so that the curve connects
        low = level - 1
        for axis in x:
            flip = (axis & level) != 0
            swap = np.where(flip, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swap)
            axis ^= swap
        level >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    parity, level = np.zeros_like(x[0]), top
    while level > 1:
        parity ^= np.where((x[-1] & level) != 0, level - 1, 0)
        level >>= 1
    x ^= parity
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | axis >> bit & 1
    return index


def _cuts(rows: DataFrame, dimension: str, cells: int) -> list:
    """The greatest values of at most ``cells`` equally full runs of ``dimension``'s sorted values.

    Whole values are compared, so sources with a long common prefix or scores
    between 0 and 1 are told apart.  Equal values are counted first; running
    counts go partition by partition.
    """
    value = F.col(dimension).alias("value")
    counts = rows.where(F.col(dimension).isNotNull()).groupBy(value).agg(F.count("*").alias("n")).orderBy("value")
    counts = saved(counts.withColumn("part", F.spark_partition_id()), "dimension-values")
    sums = counts.groupBy("part").agg(F.sum("n").alias("part_n"))
    earlier = Window.partitionBy().orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("part", F.coalesce(F.sum("part_n").over(earlier), F.lit(0)).alias("offset"), F.sum("part_n").over(Window.partitionBy()).alias("total"))
    before = F.sum("n").over(Window.partitionBy("part").orderBy("value")) - F.col("n") + F.col("offset")
    run = F.floor(before * cells / F.col("total"))
    runs = counts.join(sums, "part").withColumn("run", run).groupBy("run").agg(F.max("value").alias("last"))
    return sorted(row["last"] for row in runs.collect())


def hilbert_order(rows: DataFrame, dimensions: list[str], ties: list[str], bits: int = CELL_BITS) -> DataFrame:
    """Add ``rank``, the place of every row along the curve, from 0 without gaps.

    Each dimension is cut at its quantiles into at most ``2 ** bits`` cells;
    NULL is in the first one.
    Rows of one cell follow in the order of ``ties``.  The rows are sorted by
    range partitions and numbered from the partitions' sizes, so no task sees
    them all.
    """
    cuts = {d: _cuts(rows, d, 2**bits)[:-1] for d in dimensions}
    cell = {d: F.coalesce(sum(((F.col(d) > c).cast("int") for c in cuts[d]), F.lit(0)), F.lit(0)) for d in dimensions}

    @F.pandas_udf("long")
    def along_curve(cells: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(cells.to_numpy(), bits))

    curve = along_curve(F.struct(*(c.alias(f"d{i}") for i, c in enumerate(cell.values()))))
    ordered = rows.withColumn("_curve", curve).orderBy("_curve", *ties).withColumn("_place", F.monotonically_increasing_id())
    ordered = saved(ordered, "hilbert-order")
    # The upper bits of the row number name the partition.
    parts = ordered.groupBy(F.shiftright("_place", 33).alias("_part")).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy().orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (
        ordered.withColumn("_part", F.shiftright("_place", 33)).join(offsets, "_part")
        .withColumn("rank", F.col("_offset") + F.col("_place").bitwiseAND((1 << 33) - 1))
        .select(*rows.columns, "rank")
    )


def hilbert_shards(rows: DataFrame, dimensions: list[str], ties: list[str], n_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``: equal runs of the curve, sizes at most one apart.

    All other columns and repeated rows are kept; columns of these names and
    one named ``rank`` are replaced or dropped.  With fewer rows than shards,
    some shards stay empty.
    """
    ordered = hilbert_order(rows.drop("rank", "shard", "slot"), dimensions, ties)
    total = rows.count()
    shard = F.floor(F.col("rank") * n_shards / F.lit(max(total, 1)).cast("decimal(20,0)"))
    first = F.floor((F.col("shard") * total + n_shards - 1) / F.lit(n_shards).cast("decimal(20,0)"))
    return (
        ordered.withColumn("shard", shard.cast("int"))
        .withColumn("slot", (F.col("rank") - first).cast("long"))
        .drop("rank")
    )


def sharded_documents(docs: DataFrame, dimensions: list[str], ties: list[str], n_shards: int, row_key: Column | None = None) -> DataFrame:
    """``hilbert_shards`` for rows with long texts, in the order of the shards.

    Only the named columns are sorted along the curve.  The texts then move
    once, to the file that holds their stretch of a shard.  ``row_key`` is a key
    of the rows, if they have one.
    """
    rows = with_row_key(docs.drop("shard", "slot"), row_key)
    narrow = rows.select(ROW_KEY, *dict.fromkeys([*dimensions, *ties]))
    places = saved(hilbert_shards(narrow, dimensions, [*ties, ROW_KEY], n_shards).select(ROW_KEY, "shard", "slot"), "shard-places")
    # Hashing the short rows spares sorting the texts, and the plan is the same at every size.
    placed = rows.join(places.hint("shuffle_hash"), ROW_KEY).drop(ROW_KEY)
    return placed.repartition("shard", F.floor(F.col("slot") / FILE_ROWS)).sortWithinPartitions("shard", "slot")
