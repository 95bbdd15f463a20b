"""XML Spreadsheet 2003 workbooks for the maintenance system's bulk loader.

One workbook per source file: a fixed control sheet and a data sheet with a
loader header row and one row per ticket.  The workbook is assembled from
text fragments (envelope head, rows, envelope tail) that are sorted within
one partition per file and written as text, so no workbook is ever built in
the driver's memory.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busyard.functions.text import xml_row

#: Loader codes of the control sheet (form id, key marker, group-row marker,
#: then operation, key, and the pointer to the data sheet's first row).
CONTROL_ROWS = (("2041", "[KEY]", "[GROUPROW]"), ("[i]", "test", "[238:1;Sheet2;1:1]"))
#: Loader header of the data sheet: form id, key marker, then the field codes
#: of vehicle, odometer, tank, fuel quantity and transaction date.
DATA_HEADER = ("2041", "[KEY]", "238:2", "238:14", "238:7", "238:9", "238:3")
DATA_COLUMNS = ("op", "key", "vehicle_number", "odometer", "tank", "total_fuel", "date")

_NS = (
    'xmlns="urn:schemas-microsoft-com:office:spreadsheet" '
    'xmlns:o="urn:schemas-microsoft-com:office:office" '
    'xmlns:x="urn:schemas-microsoft-com:office:excel" '
    'xmlns:ss="urn:schemas-microsoft-com:office:spreadsheet"'
)


def _cells(values) -> str:
    return "\n".join(f'<Cell><Data ss:Type="String">{v}</Data></Cell>' for v in values)


def _control_sheet(key: str) -> str:
    rows = [CONTROL_ROWS[0], (CONTROL_ROWS[1][0], key, CONTROL_ROWS[1][2])]
    body = "\n".join(f"<Row>\n{_cells(r)}\n</Row>" for r in rows)
    return (
        '<Worksheet ss:Name="Sheet1">\n'
        f'<Table ss:ExpandedColumnCount="3" ss:ExpandedRowCount="{len(rows)}" ss:DefaultColumnWidth="60">\n'
        f"{body}\n</Table>\n</Worksheet>"
    )


def workbook_fragments(rows: DataFrame, files: DataFrame, key: str = "test") -> DataFrame:
    """Text fragments (file_name, part, seq, text) of one workbook per file.

    ``rows`` holds the loader columns plus ``file_name`` and ``line_no``;
    ``files`` lists every file that gets a workbook (one with no surviving
    ticket still gets a header-only data sheet).
    """
    counts = files.select("file_name").distinct().join(
        rows.groupBy("file_name").count(), "file_name", "left"
    ).select("file_name", F.coalesce("count", F.lit(0)).alias("n"))
    head_prefix = (
        '<?xml version="1.0"?>\n<?mso-application progid="Excel.Sheet"?>\n'
        f"<Workbook {_NS}>\n"
        '<Styles>\n<Style ss:ID="Default" ss:Name="Normal"/>\n'
        '<Style ss:ID="s62"><NumberFormat ss:Format="@"/></Style>\n</Styles>\n'
        f"{_control_sheet(key)}\n"
        '<Worksheet ss:Name="Sheet2">\n<Table ss:ExpandedColumnCount="7" ss:ExpandedRowCount="'
    )
    head_suffix = f'" ss:StyleID="s62">\n<Row>\n{_cells(DATA_HEADER)}\n</Row>'
    head = counts.select(
        "file_name",
        F.lit(0).alias("part"),
        F.lit(0).cast("long").alias("seq"),
        F.concat(F.lit(head_prefix), (F.col("n") + 1).cast("string"), F.lit(head_suffix)).alias("text"),
    )
    body = rows.select(
        "file_name", F.lit(1).alias("part"), F.col("line_no").alias("seq"), xml_row(*DATA_COLUMNS).alias("text")
    )
    tail = counts.select(
        "file_name", F.lit(2).alias("part"), F.lit(0).cast("long").alias("seq"),
        F.lit("</Table>\n</Worksheet>\n</Workbook>").alias("text"),
    )
    return head.unionByName(body).unionByName(tail)


def write_xml_workbooks(fragments: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one workbook per file under ``path/file_name=<name>/``.

    Rows are clustered by file and sorted by (part, seq) inside the task, and
    the text writer keeps that order.  With dynamic partition overwrite a
    rerun replaces only the workbooks of the files it wrote.
    """
    (
        fragments.repartition("file_name")
        .sortWithinPartitions("file_name", "part", "seq")
        .select("file_name", "text")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name")
        .text(path)
    )


_SHEET = "{urn:schemas-microsoft-com:office:spreadsheet}"
#: Rows of a workbook handed to Spark at once.
_BATCH_ROWS = 10_000


def sheet_rows(text: str, sheet: str) -> Iterator[list[str]]:
    """Cell texts of each row of the sheet named ``sheet``, in order; an empty cell is ``""``."""
    inside = False
    for event, node in ElementTree.iterparse(io.BytesIO(text.encode()), events=("start", "end")):
        if node.tag == f"{_SHEET}Worksheet":
            inside = event == "start" and node.get(f"{_SHEET}Name") == sheet
        elif event == "end" and node.tag == f"{_SHEET}Row":
            if inside:
                yield [cell.text or "" for cell in node.iter(f"{_SHEET}Data")]
            node.clear()


def read_workbook_rows(spark: SparkSession, path: str, sheet: str = "Sheet2") -> DataFrame:
    """Rows of one sheet of every workbook under ``path/file_name=<name>/``.

    Returns ``file_name``, ``row_no`` from 1 and the loader's seven columns as
    text.  Each workbook is parsed by one task.
    """
    columns = ["file_name", "row_no", *DATA_COLUMNS]

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, text in zip(batch["file_name"], batch["value"]):
                rows = []
                for row_no, cells in enumerate(sheet_rows(text, sheet), 1):
                    rows.append((name, row_no, *cells))
                    if len(rows) == _BATCH_ROWS:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                yield pd.DataFrame(rows, columns=columns)

    texts = spark.read.schema("value string, file_name string").text(path, wholetext=True)
    return texts.mapInPandas(parsed, "file_name string, row_no long, " + ", ".join(f"{c} string" for c in DATA_COLUMNS))
