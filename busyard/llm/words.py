"""Column expressions over the words of a text, shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a longest run of characters other than ASCII white space.
BLANKS = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for NULL or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A plain expression used inside a higher-order function is evaluated again
    for every element; a lambda variable is not.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def pieces(values: Column) -> Column:
    """The array cut into about as many runs as each run is long.

    Spark copies an array that grows inside an expression at every step, and
    searching one for every element of another takes the product of their
    sizes.  Work done per run, then over the runs, keeps long arrays affordable.
    """
    size = lambda v: F.greatest(F.ceil(F.sqrt(F.size(v))).cast("int"), F.lit(1))
    cut = lambda v: let(size(v), lambda n: F.transform(indices(F.ceil(F.size(v) / n).cast("int")), lambda i: F.slice(v, i * n + 1, n)))
    return let(values, cut)


def running_totals(values: Column) -> Column:
    """For each number of an array, the sum of all up to it."""
    none = F.array().cast("array<int>")
    last = lambda totals: F.coalesce(F.get(totals, F.size(totals) - 1), F.lit(0))
    totals = lambda numbers: F.aggregate(numbers, none, lambda done, x: F.concat(done, F.array(last(done) + x)))
    carried = lambda runs: totals(F.transform(runs, last))
    shifted = lambda runs: let(carried(runs), lambda sums: F.transform(
        runs, lambda run, i: F.transform(run, lambda x: x + F.coalesce(F.get(sums, i - 1), F.lit(0)))
    ))
    return F.flatten(let(F.transform(pieces(values), totals), shifted))


def indices(length: Column) -> Column:
    """``[0, 1, ..., length - 1]``, empty for a length of zero or less."""
    return F.when(length > 0, F.sequence(F.lit(0), length - 1)).otherwise(F.array().cast("array<int>"))
