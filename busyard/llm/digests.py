"""SHA-256 digests over the rows of a group, in constant memory."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMPTY_SHA256 = sha256(b"").hexdigest()


def sha256_in_order(rows: DataFrame, group: str, order: list[Column | str], value: Column, separator: str) -> DataFrame:
    """``group`` and ``sha256``: the digest of its values, in order and joined by ``separator``.

    Rows are sorted by Spark and hashed as they pass, so a task holds one batch
    however large a group is.  NULL values count as empty text.
    """
    between = separator.encode()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, current, schema = None, None, None
        for batch in batches:
            schema = pa.schema([batch.schema.field(0), pa.field("sha256", pa.string())])
            done = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is None or key != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    state, current = sha256(text), key
                else:
                    state.update(between)
                    state.update(text)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], schema.field(0).type), pa.array([state.hexdigest()])], schema=schema)

    kind = dict(rows.dtypes)[group]
    value = F.coalesce(value.cast("string"), F.lit("")).cast("binary")
    sorted_rows = rows.repartition(group).sortWithinPartitions(group, *order).select(group, value.alias("value"))
    return sorted_rows.mapInArrow(digests, f"`{group}` {kind}, sha256 string")
