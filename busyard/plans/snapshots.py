"""Dashboard snapshots: a filtered table copy written as a CSV extract."""

from __future__ import annotations

from pyspark.sql import DataFrame

from busyard.operators.snapshots import lookup_rows
from busyard.sources.csv import write_csv_extract


def snapshot_table(
    source: DataFrame,
    path: str,
    equals: dict | None = None,
    columns: list[str] | None = None,
    limit: int | None = None,
    order_by: list[str] | None = None,
) -> DataFrame:
    """Write the whole table, or the rows matching ``equals``, as one CSV with a header; return the rows.

    ``limit`` caps a dashboard sample; with ``order_by`` the sample is a
    repeatable top-k instead of an arbitrary one.
    """
    rows = lookup_rows(source, equals, columns)
    if limit is not None:
        rows = (rows.orderBy(*order_by) if order_by else rows).limit(limit)
    write_csv_extract(rows, path, single_file=True)
    return rows
