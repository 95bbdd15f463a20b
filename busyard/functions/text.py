"""Text expressions: flags inside letter codes, department codes, XML cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_flag(codes: Column | str, letter: str) -> Column:
    """True when a letter code string contains ``letter`` (case-sensitive); NULL is False."""
    return F.coalesce(_col(codes).contains(letter), F.lit(False))


def split_department(code: Column | str) -> tuple[Column, Column]:
    """(mode, cost center): the first two and the last three characters of a department code."""
    c = _col(code)
    return F.left(c, F.lit(2)), F.right(c, F.lit(3))


def mode_label(mode: Column | str) -> Column:
    """``Mode_`` followed by the mode; a NULL mode gives just ``Mode_``."""
    return F.concat_ws("", F.lit("Mode_"), _col(mode))


def xml_escape(c: Column | str) -> Column:
    """Escape ``&``, ``<`` and ``>`` for XML text content; NULL becomes empty text."""
    s = F.coalesce(_col(c).cast("string"), F.lit(""))
    return F.replace(F.replace(F.replace(s, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def xml_row(*cols: Column | str) -> Column:
    """One spreadsheet row: every value in a string cell, cells on their own lines."""
    cells = [F.concat(F.lit('<Cell><Data ss:Type="String">'), xml_escape(c), F.lit("</Data></Cell>")) for c in cols]
    return F.concat(F.lit("<Row>\n"), F.concat_ws("\n", *cells), F.lit("\n</Row>"))
