"""Mix sources to target weights with Sainte-Lague apportionment.

The corpus is thought of as blocks of equally many words.  Blocks go to
sources, and a source's blocks to its shards, by the highest quotients
``claim / (2 * seats + 1)``.  Within a shard the documents stand in a seeded
order, and the shard's blocks are taken from the start of it, going round
again where the shard must give more than it has.

Only built-in DataFrame functions are used.  A source is cut into shards of a
few thousand documents, so no task ever orders a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busyard.llm.tables import ROW_KEY, saved, with_row_key
from busyard.llm.words import words

#: Words in a block.
BLOCK = 64
SHARD_DOCS = 4096


def apportion(claims: DataFrame, unit: str, by: list[str]) -> DataFrame:
    """Add ``seats``: how many of a group's ``places`` each ``unit`` receives.

    ``claims`` has ``claim`` and, equal within a group ``by``, ``places``.
    Each unit's seats are known up to a few from its exact share, so only the
    quotients around that share are ranked.  Equal quotients go to the smaller
    unit.  Units without a claim get nothing.
    """
    group = Window.partitionBy(*by)
    share = F.col("claim") / F.sum("claim").over(group) * F.col("places")
    half = F.count_if(F.col("claim") > 0).over(group) / 2
    seats_at = lambda places: F.floor(F.col("share") * places / F.col("places") + 0.5)
    bounded = (
        claims.withColumns({"share": F.when((F.col("claim") > 0) & (F.col("places") > 0), share).otherwise(0.0), "half": half})
        .withColumn("sure", F.when(F.col("share") > 0, F.greatest(seats_at(F.col("places") - F.col("half")) - 1, F.lit(0))).otherwise(0))
        .withColumn("most", F.when(F.col("share") > 0, seats_at(F.col("places") + F.col("half")) + 1).otherwise(0))
        .withColumn("open", F.col("places") - F.sum("sure").over(group))
    )
    quotient = F.col("share") / (2 * F.col("seat") + 1)
    rank = F.row_number().over(group.orderBy(F.desc("quotient"), F.asc_nulls_last(unit), "seat"))
    keys = [*by, unit]
    return (
        bounded.withColumn("seat", F.explode_outer(F.when(F.col("most") > F.col("sure"), F.sequence("sure", F.col("most") - 1))))
        .withColumn("quotient", quotient)
        .withColumn("won", (F.col("seat").isNotNull() & (rank <= F.col("open"))).cast("long"))
        .groupBy(*keys)
        .agg(
            *(F.first(c).alias(c) for c in claims.columns if c not in keys),
            (F.first("sure") + F.sum("won")).cast("long").alias("seats"),
        )
    )


def source_targets(sources: DataFrame, max_epochs: int) -> DataFrame:
    """Add ``target``: each source's words in the mix.

    All words are shared out by ``weight``; no source gives more than
    ``max_epochs`` times its ``source_size``, and what it cannot give goes to
    the others by weight.  Sources sorted by ``size / weight`` fill up in that
    order, so running sums find the level at which the rest stand.
    """
    whole = Window.partitionBy()
    order = whole.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0))
    return (
        sources.withColumn("most", F.col("source_size") * max_epochs)
        .withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(whole)))
        .drop("most", "level")
    )


def mix(docs: DataFrame, weight: Column, *, max_epochs: int = 3, block: int = BLOCK, seed: int = 0) -> DataFrame:
    """How many words the mix takes from every document.

    ``weight`` is an expression over ``source`` and ``place``, the source's
    place in code-point order from 0, NULL last.  Returns ``doc_id``,
    ``size`` (words), ``source_size``, ``target`` and ``taken``, which counts
    repeats and is at most ``max_epochs`` times the size.  Every input row
    gives one row; the same input and seed give the same result.
    """
    return _takes(docs, ["doc_id"], weight, max_epochs, block, seed)


def _takes(docs: DataFrame, keys: list[str], weight: Column, max_epochs: int, block: int, seed: int) -> DataFrame:
    """``mix`` with the columns ``keys`` of every row in place of ``doc_id``."""
    # Rows without an id are dealt and ordered by their text.
    unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("unnamed")
    sized = saved(docs.select(*keys, "source", unnamed, F.size(words(F.col("text"))).cast("long").alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    placed = sources.withColumn("place", F.row_number().over(Window.partitionBy().orderBy(F.asc_nulls_last("source"))) - 1)
    targets = source_targets(placed.withColumn("weight", weight), max_epochs)
    places = F.round(F.sum("target").over(Window.partitionBy()) / block).cast("long")
    quotas = saved(apportion(targets.withColumns({"claim": F.col("target"), "places": places}), "source", []).select(
        F.col("source").alias("of"), "source_size", "target", "seats", F.ceil(F.col("n_docs") / SHARD_DOCS).alias("n_shards")
    ), "quotas")

    ticket = F.xxhash64(F.lit(seed), "doc_id", "unnamed")
    dealt = sized.join(quotas, F.col("source").eqNullSafe(F.col("of"))).withColumn("shard", F.pmod(ticket, F.col("n_shards")))
    shards = dealt.groupBy("of", "shard").agg(
        F.sum("size").alias("claim"), F.first("seats").alias("places")
    )
    shard_quotas = apportion(shards, "shard", ["of"]).select(
        F.col("of").alias("quota_of"), F.col("shard").alias("quota_shard"), F.col("claim").alias("shard_size"),
        F.least(F.col("seats") * block, F.col("claim") * max_epochs).alias("quota"),
    )
    ahead = Window.partitionBy("of", "shard").orderBy(F.xxhash64(F.lit(seed), F.lit("order"), "doc_id", "unnamed"), *keys, "size")
    passes = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(0)
    rest = F.col("quota") - passes * F.col("shard_size") - F.col("before")
    return (
        dealt.withColumn("before", F.coalesce(F.sum("size").over(ahead.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .join(shard_quotas, F.col("of").eqNullSafe(F.col("quota_of")) & (F.col("shard") == F.col("quota_shard")))
        .select(
            *keys, "size", "source_size", "target",
            (passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))).cast("long").alias("taken"),
        )
    )


def mixed_documents(
    docs: DataFrame, weight: Column, *, max_epochs: int = 3, block: int = BLOCK, seed: int = 0, row_key: Column | None = None
) -> DataFrame:
    """The mix as documents: whole copies, and a shortened one where a quota ends.

    Documents the mix does not use are left out.  Columns are unchanged;
    ``n_chars`` follows a shortened text.  Rows count one by one, also those
    without an id or with the same one.  ``row_key`` is a key of the rows, if
    they have one.
    """
    rows = with_row_key(docs, row_key)
    takes = _takes(rows, ["doc_id", ROW_KEY], weight, max_epochs, block, seed).where("taken > 0")
    takes = saved(takes.select(ROW_KEY, F.col("size").alias("_size"), F.col("taken").alias("_taken")), "takes")
    # Hashing the short rows spares sorting the texts, and the plan is the same at every size.
    copies = rows.join(takes.hint("shuffle_hash"), ROW_KEY).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")))))
    left = F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")
    shortened = F.array_join(F.slice(words(F.col("text")), F.lit(1), left.cast("int")), " ")
    out = copies.withColumn("text", F.when(left < F.col("_size"), shortened).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(left < F.col("_size"), F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return out.select(docs.columns)
