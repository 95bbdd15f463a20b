"""Named jobs: each function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet file per operational table
(``stop_visits.parquet``, ``trips.parquet`` ...).  Parameters that a caller
may change (day ranges, thresholds, ids) are keyword arguments with the
agency's defaults; with no day range a job covers every day in its tables.

Several jobs have a plain SQL statement of what they compute in a ``.sql``
file beside this package (same name as the job), written for any engine that
can read the tables as views under their own names.  The test suite runs
them as an independent check of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The SQL statement stating what job ``name`` returns."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
