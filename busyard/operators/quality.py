"""Data-quality checks: step profiles and output-contract validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile_steps(steps: dict[str, DataFrame], path: str, preview: int = 5) -> DataFrame:
    """Write each step's result under ``path/<step>/`` and profile it on the way.

    Returns ``step``, ``num_records`` and ``preview``: up to ``preview`` records
    as JSON.  Records are counted while they are written, so no result is
    computed or read a second time; the preview reads the first of the written
    rows.  A step without records has 0 and an empty preview.
    """
    spark, profiles = next(iter(steps.values())).sparkSession, []
    for step, result in steps.items():
        seen = Observation(step)
        target = f"{path.rstrip('/')}/{step}"
        result.observe(seen, F.count(F.lit(1)).alias("num_records")).write.mode("overwrite").parquet(target)
        first = spark.read.schema(result.schema).parquet(target).limit(preview).select(F.to_json(F.struct("*")).alias("record"))
        profiles.append((step, seen.get.get("num_records") or 0, [row["record"] for row in first.collect()]))
    return spark.createDataFrame(profiles, "step string, num_records long, preview array<string>")


def conform(df: DataFrame, layout: list[tuple[str, T.DataType, bool]], renames: dict[str, str] | None = None) -> DataFrame:
    """Name, select, order and type columns to an output layout.

    ``renames`` maps layout names to source column names where they differ.
    Casts are ANSI casts, so a value that does not fit the layout fails the
    job instead of turning into NULL.
    """
    renames = renames or {}
    return df.select(*[F.col(f"`{renames.get(name, name)}`").cast(dtype).alias(name) for name, dtype, _ in layout])


def validate_contract(df: DataFrame, layout: list[tuple[str, T.DataType, bool]], source: str = "") -> DataFrame:
    """Violations per contract column: missing, values of the wrong type, unexpected NULLs.

    ``df`` may hold typed columns or text read back from a CSV file; text
    values are checked with ``try_cast``.  One aggregate computes every
    count in a single pass, and ``unpivot`` turns it into one row per
    column.
    """
    present = set(df.columns)
    aggs = []
    for name, dtype, nullable in layout:
        if name not in present:
            continue
        c = F.col(f"`{name}`")
        bad_type = c.isNotNull() & c.cast("string").try_cast(dtype).isNull()
        aggs.append(F.count_if(bad_type).alias(f"{name}__type"))
        aggs.append((F.count_if(c.isNull()) if not nullable else F.lit(0).cast("long")).alias(f"{name}__null"))
    counts = df.agg(*aggs) if aggs else df.sparkSession.range(1).select()
    rows = []
    for name, dtype, nullable in layout:
        if name in present:
            rows.append(
                F.struct(
                    F.lit(name).alias("column"),
                    F.lit(dtype.simpleString()).alias("expected_type"),
                    F.lit(False).alias("missing"),
                    F.col(f"{name}__type").alias("wrong_type"),
                    F.col(f"{name}__null").alias("unexpected_nulls"),
                )
            )
        else:
            rows.append(
                F.struct(
                    F.lit(name).alias("column"),
                    F.lit(dtype.simpleString()).alias("expected_type"),
                    F.lit(True).alias("missing"),
                    F.lit(0).cast("long").alias("wrong_type"),
                    F.lit(0).cast("long").alias("unexpected_nulls"),
                )
            )
    extra = sorted(present - {n for n, _, _ in layout})
    for name in extra:
        rows.append(
            F.struct(
                F.lit(name).alias("column"),
                F.lit("unexpected column").alias("expected_type"),
                F.lit(False).alias("missing"),
                F.lit(0).cast("long").alias("wrong_type"),
                F.lit(0).cast("long").alias("unexpected_nulls"),
            )
        )
    return counts.select(F.explode(F.array(*rows)).alias("v")).select(F.lit(source).alias("source"), "v.*")
