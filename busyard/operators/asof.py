"""As-of join: each row on the left takes the latest earlier row on the right."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busyard.session import checkpoint_root


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, name: str = "match") -> DataFrame:
    """Add ``name``: the struct of ``right`` with the greatest ``right_time`` up to ``left_time``.

    Both sides have ``key`` and a timestamp.  However old the match is, it is
    found; without one the struct is NULL.  Ties at one time go to the greatest
    remaining columns of ``right``, in their order.  Every left row with a key
    gives one row.

    A key may have a long history, so it is cut into days.  Within a day one
    window finds the latest earlier row.  Only the last row of each day is then
    carried on to the days that follow.
    """
    rest = [c for c in right.columns if c not in (key, right_time)]
    match = F.struct(F.col(right_time), *rest)
    # At the same time, the right side sorts first and so counts as earlier.
    events = right.where(F.col(right_time).isNotNull()).select(
        key, F.col(right_time).alias("__at"), F.lit(0).alias("__left"), match.alias("__match")
    )
    asked = left.where(F.col(key).isNotNull()).select(
        key, F.col(left_time).alias("__at"), F.lit(1).alias("__left"), F.struct(*left.columns).alias("__row")
    )
    rows = events.unionByName(asked, allowMissingColumns=True).withColumn("__day", F.to_date("__at"))
    day = Window.partitionBy(key, "__day").orderBy("__at", "__left")
    seen = rows.withColumns({
        "__match": F.max("__match").over(day.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "__last": F.lead("__left").over(day).isNull(),
    })
    checkpoint_root(left.sparkSession)
    kept = seen.where("__left = 1 or __last").checkpoint()
    before = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    carried = kept.where("__last").select(key, "__day", F.max("__match").over(before).alias("__carried"))
    found = kept.where("__left = 1").withColumnRenamed(key, "__key").withColumnRenamed("__day", "__on")
    same_day = (F.col("__key") == F.col(key)) & F.col("__on").eqNullSafe(F.col("__day"))
    return found.join(carried, same_day).select("__row.*", F.coalesce("__match", "__carried").alias(name))
