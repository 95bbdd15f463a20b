"""Valid-time dimensions: stop points, lines and vehicles with versions.

A version is valid from ``valid_from`` to ``valid_until``, both inclusive.
Facts meet dimensions with an equi-join on the id plus a range condition,
which Spark runs as a hash join with a residual filter; versions that overlap
multiply fact rows, exactly as the extract's joins do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def valid_time_join(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    at: str = "opd_date",
    valid_from: str = "valid_from",
    valid_until: str = "valid_until",
    how: str = "inner",
) -> DataFrame:
    """Join each fact to every version of its dimension row valid on ``at``.

    ``dim`` columns other than the key and the validity bounds are appended.
    """
    d = dim.withColumnRenamed(dim_key, "__dim_key").withColumnRenamed(valid_from, "__vf").withColumnRenamed(
        valid_until, "__vu"
    )
    cond = (facts[fact_key] == d["__dim_key"]) & facts[at].between(d["__vf"], d["__vu"])
    return facts.join(d, cond, how).drop("__dim_key", "__vf", "__vu")


def line_versions(network_names: DataFrame) -> DataFrame:
    """Line versions: (line_id, route, valid_from, valid_until)."""
    return network_names.where(F.col("kind") == "line").select(
        F.col("object_id").alias("line_id"), F.col("short_name").alias("route"), "valid_from", "valid_until"
    )


def vehicle_versions(network_names: DataFrame) -> DataFrame:
    """Vehicle versions: (vehicle_id, vehicle_name, valid_from, valid_until)."""
    return network_names.where(F.col("kind") == "vehicle").select(
        F.col("object_id").alias("vehicle_id"), F.col("short_name").alias("vehicle_name"), "valid_from", "valid_until"
    )


def version_timeline(versions: DataFrame, keys: list[str], valid_from: str = "valid_from", valid_until: str = "valid_until") -> DataFrame:
    """Mended versions: on any day at most one version of each ``keys`` holds.

    Of versions valid on a day, the one with the latest ``valid_from`` keeps it.
    Each unbroken run of days that a version keeps is a row, with
    ``version_from``, the version's original start.  Days without a version stay
    without one; a version that ends before it starts holds on no day.

    The versions' starts and ends cut the days into stretches; each stretch
    finds its version, and stretches of one version that adjoin are joined.
    """
    others = [c for c in versions.columns if c not in (*keys, valid_from, valid_until)]
    version = F.struct(valid_from, valid_until, *others).alias("__version")
    held = versions.where(F.col(valid_from) <= F.col(valid_until)).select(*keys, version)
    edges = held.select(*keys, F.explode(F.array(f"__version.{valid_from}", F.date_add(f"__version.{valid_until}", 1))).alias("__start")).distinct()
    order = Window.partitionBy(*keys).orderBy("__start")
    stretches = edges.withColumn("__end", F.date_sub(F.lead("__start").over(order), 1)).where(F.col("__end").isNotNull())
    covered = F.col("__start").between(F.col(f"__version.{valid_from}"), F.col(f"__version.{valid_until}"))
    kept = stretches.join(held, keys).where(covered).groupBy(*keys, "__start", "__end").agg(F.max("__version").alias("__version"))
    goes_on = (F.date_add(F.lag("__end").over(order), 1) == F.col("__start")) & (F.lag("__version").over(order) == F.col("__version"))
    runs = kept.withColumn("__new", F.when(goes_on, 0).otherwise(1)).withColumn("__run", F.sum("__new").over(order))
    return runs.groupBy(*keys, "__run", "__version").agg(F.min("__start").alias("__start"), F.max("__end").alias("__end")).select(
        *keys, F.col("__start").alias(valid_from), F.col("__end").alias(valid_until),
        F.col(f"__version.{valid_from}").alias("version_from"), *(F.col(f"__version.{c}").alias(c) for c in others),
    )


def network_version_timeline(network_points: DataFrame, network_names: DataFrame) -> DataFrame:
    """Stop points, lines and vehicles with at most one version on any day."""
    points = network_points.select(F.lit("point").alias("kind"), F.col("point_id").alias("id"), "valid_from", "valid_until", F.col("point_name").alias("name"))
    names = network_names.select("kind", F.col("object_id").alias("id"), "valid_from", "valid_until", F.col("short_name").alias("name"))
    return version_timeline(points.unionByName(names), ["kind", "id"]).select("kind", "id", "valid_from", "valid_until", "version_from", "name")


def _versions(network_points: DataFrame, network_names: DataFrame) -> DataFrame:
    points = network_points.select(
        F.lit("point").alias("kind"),
        F.col("point_id").alias("id"),
        "valid_from",
        "valid_until",
        F.to_json(F.struct("point_name", "gps_latitude", "gps_longitude")).alias("payload"),
    )
    names = network_names.select(
        "kind",
        F.col("object_id").alias("id"),
        "valid_from",
        "valid_until",
        F.to_json(F.struct("short_name")).alias("payload"),
    )
    return points.unionByName(names).distinct()


def valid_version_overlaps(network_points: DataFrame, network_names: DataFrame) -> DataFrame:
    """Pairs of versions of the same point, line or vehicle whose ranges share a day.

    Versions of one id are few (a dimension), so the self-join on (kind, id)
    stays small; each unordered pair is emitted once through a total order.
    """
    v = _versions(network_points, network_names).withColumn(
        "order_key", F.struct("valid_from", "valid_until", "payload")
    )
    a = v.alias("a")
    b = v.alias("b")
    pairs = a.join(
        b,
        (F.col("a.kind") == F.col("b.kind"))
        & (F.col("a.id") == F.col("b.id"))
        & (F.col("a.order_key") < F.col("b.order_key"))
        & (F.col("a.valid_from") <= F.col("b.valid_until"))
        & (F.col("b.valid_from") <= F.col("a.valid_until")),
    )
    return pairs.select(
        F.col("a.kind").alias("kind"),
        F.col("a.id").alias("id"),
        F.col("a.valid_from").alias("first_from"),
        F.col("a.valid_until").alias("first_until"),
        F.col("b.valid_from").alias("second_from"),
        F.col("b.valid_until").alias("second_until"),
        (
            F.datediff(F.least("a.valid_until", "b.valid_until"), F.greatest("a.valid_from", "b.valid_from")) + 1
        ).alias("overlap_days"),
    )


def unmatched_dimension_days(
    distinct_stops: DataFrame, trips: DataFrame, network_points: DataFrame, network_names: DataFrame
) -> DataFrame:
    """Per day, ids referenced by stops or trips that have no version valid that day.

    ``distinct_stops`` holds one row per stop event.  References are counted
    per (day, kind, id) first, so the anti-join (id equality plus the validity
    range) meets a busy point once a day, not once a stop.
    """

    def unmatched(refs: DataFrame, dim: DataFrame, kind: str) -> DataFrame:
        d = dim.select(F.col("id").alias("__id"), "valid_from", "valid_until")
        counted = refs.groupBy("opd_date", "id").agg(F.count("*").alias("rows"))
        cond = (counted["id"] == d["__id"]) & counted["opd_date"].between(d["valid_from"], d["valid_until"])
        return counted.join(d, cond, "left_anti").select("opd_date", F.lit(kind).alias("kind"), "id", "rows")

    points = network_points.select(F.col("point_id").alias("id"), "valid_from", "valid_until")
    lines = network_names.where(F.col("kind") == "line").select(F.col("object_id").alias("id"), "valid_from", "valid_until")
    vehicles = network_names.where(F.col("kind") == "vehicle").select(
        F.col("object_id").alias("id"), "valid_from", "valid_until"
    )
    return (
        unmatched(distinct_stops.select("opd_date", F.col("point_id").alias("id")), points, "point")
        .unionByName(unmatched(trips.select("opd_date", F.col("line_id").alias("id")), lines, "line"))
        .unionByName(unmatched(trips.select("opd_date", F.col("vehicle_id").alias("id")), vehicles, "vehicle"))
    )
