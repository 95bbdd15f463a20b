"""Repair the order of roles in conversations with as few edits as possible.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Broken ones are mended by a dynamic programme
over (turn, last role): keep, rerole, delete or insert, at the lowest cost.

The programme runs backwards, as each edit depends on what the rest still
costs.  Only every square root of n-th cost vector is stored; going forward,
each block's vectors are computed again from the next stored one.  So a long
conversation needs one byte per turn and a few small vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: White space: a text of nothing else is blank.
SPACE = " \t\n\v\f\r"
#: Faults of a turn; a turn has the first that applies.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

#: States by the last role so far: none, system, user, assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_FINAL = (_START, _ASSISTANT)
#: The state after a user or an assistant turn, whichever may follow.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_NEVER = 1 << 60
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}


def _kept(state: int, initial: str) -> int | None:
    """The state after a turn with this initial, if it may follow."""
    if initial == "s":
        return _SYSTEM if state == _START else None
    return _NEXT[state] if initial in "ua" and initial == "  ua"[_NEXT[state]] else None


_KEEP = {initial: [_kept(state, initial) for state in range(4)] for initial in "sua-"}


def _choices(turn: tuple[str, int], state: int, rest: list[int]) -> Iterator[tuple[str, int, int]]:
    """Edits that use up ``turn``, with the state after them and the cost from here on."""
    initial, fault = turn
    yield "D", state, DELETE_COST + rest[state]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if (after := _KEEP[initial][state]) is not None:
            yield "K", after, extra + rest[after]
        yield "R", _NEXT[state], extra + REROLE_COST + rest[_NEXT[state]]


def _with_inserts(costs: list[int]) -> list[int]:
    for _ in range(3):
        costs = [min(cost, INSERT_COST + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    return costs


def _before(turn: tuple[str, int], rest: list[int]) -> list[int]:
    return _with_inserts([min(cost for _, _, cost in _choices(turn, state, rest)) for state in range(4)])


def cheapest_edits(initials: str, faults: list[int]) -> tuple[int, list[tuple[str, int | None, str | None]]]:
    """Cost and edits ``(kind, turn, new role)`` that mend a conversation.

    Kinds are ``K``, ``R``, ``D`` and ``I``.  Of equally cheap ways, the one
    whose kinds read least in ASCII order is taken.
    """
    turns = list(zip(initials, faults))
    block = isqrt(len(turns)) + 1
    costs = _with_inserts([0 if state in _FINAL else _NEVER for state in range(4)])
    stored = {len(turns): costs}
    for i in range(len(turns) - 1, -1, -1):
        costs = _before(turns[i], costs)
        if i % block == 0:
            stored[i] = costs

    edits, state = [], _START
    for first in range(0, len(turns) + 1, block):
        end = min(first + block, len(turns))
        vectors = [stored[end]]
        for i in range(end - 1, first - 1, -1):
            vectors.append(_before(turns[i], vectors[-1]))
        vectors.reverse()
        at = first
        while at < end or (at == len(turns) and state not in _FINAL):
            here = vectors[at - first]
            options = [("I", _NEXT[state], INSERT_COST + here[_NEXT[state]])]
            if at < end:
                options += _choices(turns[at], state, vectors[at - first + 1])
            kind, after, _ = min(option for option in options if option[2] == here[state])
            edits.append((kind, None if kind == "I" else at, _ROLES[after] if kind in "IR" else None))
            state, at = after, at + (kind != "I")
    return stored[0][_START], edits


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` with each turn's ``place`` (from 0) and ``fault``.

    Turns follow by ``turn``, NULL first, then by role and text.  A turn is
    blank without a character other than white space, a duplicate if an earlier
    one has the same role and text, and truncated if its last such character
    ends no sentence.  NULL roles and texts are empty.
    """
    order = [F.asc_nulls_first("turn"), "role", "text"]
    conversation = Window.partitionBy("conv_id").orderBy(*order)
    turns = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    numbered = turns.withColumn("place", F.row_number().over(conversation) - 1)
    # Turns are already dealt by conversation, so this window shuffles nothing.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    last = F.right(F.rtrim(F.col("text"), F.lit(SPACE)), F.lit(1))
    fault = (
        F.when(last == "", BLANK).when(F.row_number().over(same) > 1, DUPLICATE)
        .when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    )
    return numbered.withColumn("fault", fault)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation in ``turns`` (from ``numbered_turns``).

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the least and
    the greatest), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbours whose roles may not follow each other), ``cost`` and ``edits``
    in order: ``kind`` (K keep, R rerole, D delete, I insert), ``place`` of the
    turn (NULL for inserts) and the new ``role``.  Rows without a ``conv_id``
    are one conversation.
    """

    @F.pandas_udf("cost long, edits array<struct<kind string, place int, role string>>")
    def repair(initials: pd.Series, faults: pd.Series) -> pd.DataFrame:
        mended = [cheapest_edits(i, [int(c) for c in f]) for i, f in zip(initials, faults)]
        return pd.DataFrame({"cost": [m[0] for m in mended], "edits": [[dict(zip(("kind", "place", "role"), e)) for e in m[1]] for m in mended]})

    initial = F.substring("role", 1, 1)
    coded = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    count = lambda fault: F.count_if(F.col("fault") == fault)
    per_conversation = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1, F.lit(0)).alias("span"),
        F.sort_array(F.collect_list(F.struct("place", coded.alias("initial"), F.col("fault").cast("string").alias("fault"), "turn"))).alias("turns"),
        count(BLANK).alias("blank"), count(DUPLICATE).alias("duplicate"), count(TRUNCATED).alias("truncated"),
    )
    joined = lambda field: F.array_join(F.col(f"turns.{field}"), "")
    initials = joined("initial")
    pairs = F.zip_with("turns.initial", F.slice("turns.initial", F.lit(2), F.size("turns")), lambda a, b: F.concat(a, b))
    numbers = F.size(F.array_distinct(F.filter("turns.turn", lambda turn: turn.isNotNull())))
    return per_conversation.withColumn("mended", repair(initials, joined("fault"))).select(
        "conv_id", (F.col("span") - numbers).cast("long").alias("gaps"), "blank", "duplicate", "truncated",
        F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        "mended.cost", "mended.edits",
    )


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The mended conversations: ``conv_id``, ``place`` (from 0, with holes), ``role`` and ``text``.

    ``turns`` and ``plans`` come from ``numbered_turns`` and ``plan_repairs``.
    Inserted turns have empty texts.
    """
    steps = plans.select(F.col("conv_id").alias("of"), F.posexplode("edits").alias("step", "edit")).where("edit.kind <> 'D'")
    old = turns.select("conv_id", F.col("place").alias("old_place"), F.col("role").alias("old_role"), "text")
    same = F.col("of").eqNullSafe(F.col("conv_id")) & (F.col("edit.place") == F.col("old_place"))
    return steps.join(old, same, "left").select(
        F.col("of").alias("conv_id"), F.col("step").alias("place"), F.coalesce("edit.role", "old_role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
