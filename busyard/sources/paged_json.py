"""Paged JSON collections read in parallel: one Spark partition per page.

A collection is addressed by ``startIndex`` and ``results`` (page size); a
page body is ``{"results": [ {...}, ... ]}``.  The data source plans one
input partition per page, so pages are fetched by the executors in
parallel and never pass through the driver.  The transport is chosen by
the endpoint: ``http(s)://`` endpoints are requested with ``startIndex``
and ``results`` query parameters; any other endpoint is a folder of
landed pages, ``<endpoint>/startIndex=<i>/`` holding the page body, on any
file system that all executors reach.

A growing collection can be followed as a stream.  A page is finished once it
is full or a later page exists.  Each finished page is read once; the last page
is asked again as it fills, for its new items only.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition


class PagePartition(InputPartition):
    """One page, or its items from ``skip`` up to ``until``."""

    def __init__(self, start_index: int, skip: int = 0, until: int | None = None):
        super().__init__(start_index)
        self.start_index, self.skip, self.until = start_index, skip, until


def file_system(endpoint: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder; Spark names local ones ``file:/path``."""
    return fs.FileSystem.from_uri(f"/{endpoint.removeprefix('file:').lstrip('/')}" if endpoint.startswith("file:") else endpoint)


def fetch_page(endpoint: str, start_index: int, page_size: int, timeout: float = 60.0) -> dict:
    if endpoint.startswith(("http://", "https://")):
        query = urllib.parse.urlencode({"startIndex": start_index, "results": page_size})
        sep = "&" if "?" in endpoint else "?"
        with urllib.request.urlopen(f"{endpoint}{sep}{query}", timeout=timeout) as resp:
            return json.loads(resp.read().decode("utf-8"))
    files, folder = file_system(endpoint)
    found = files.get_file_info(fs.FileSelector(f"{folder}/startIndex={start_index}", allow_not_found=True))
    results: list = []
    for file in sorted(found, key=lambda f: f.path):
        if file.is_file and not file.base_name.startswith((".", "_")):
            with files.open_input_stream(file.path) as stream:
                bodies = stream.read().decode("utf-8").split("\n")
            results.extend(item for body in bodies if body.strip() for item in json.loads(body).get("results", []))
    return {"results": results}


def pages_so_far(endpoint: str, page_size: int) -> tuple[int, int]:
    """How many pages are finished, and how many items the page after them holds.

    An ``http`` endpoint tells its number of items as ``total`` in every body.
    """
    if endpoint.startswith(("http://", "https://")):
        return divmod(int(fetch_page(endpoint, 0, 0)["total"]), page_size)
    files, folder = file_system(endpoint)
    names = [f.base_name for f in files.get_file_info(fs.FileSelector(folder, allow_not_found=True))]
    starts = [int(name.removeprefix("startIndex=")) for name in names if name.startswith("startIndex=")]
    if not starts:
        return 0, 0
    items = len(fetch_page(endpoint, max(starts), page_size)["results"])
    return (max(starts) // page_size + 1, 0) if items >= page_size else (max(starts) // page_size, items)


def _convert(value, dtype: T.DataType):
    if value is None:
        return None
    if isinstance(dtype, T.ArrayType):
        return [_convert(v, dtype.elementType) for v in value]
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return int(value)
    if isinstance(dtype, T.DoubleType):
        return float(value)
    if isinstance(dtype, T.BooleanType):
        return bool(value)
    if isinstance(dtype, T.StringType):
        return str(value)
    if isinstance(dtype, T.TimestampNTZType):
        return dt.datetime.fromisoformat(value)
    return value


class _Pages:
    """What reading a page has in common for scans and streams."""

    def __init__(self, schema: T.StructType, options: dict):
        self.schema = schema
        self.endpoint = options["endpoint"]
        self.page_size = int(options.get("page_size", 100))

    def read(self, partition: PagePartition):
        page = fetch_page(self.endpoint, partition.start_index, self.page_size)
        for item in page.get("results", [])[partition.skip:partition.until]:
            yield tuple(_convert(item.get(f.name), f.dataType) for f in self.schema.fields)


class PagedJsonReader(_Pages, DataSourceReader):
    def __init__(self, schema: T.StructType, options: dict):
        super().__init__(schema, options)
        self.total = int(options["total"])

    def partitions(self):
        pages = math.ceil(self.total / self.page_size) if self.total else 0
        return [PagePartition(i * self.page_size) for i in range(pages)]


class PagedJsonStreamReader(_Pages, DataSourceStreamReader):
    """Offsets are the finished pages and the items seen of the page after them."""

    def initialOffset(self) -> dict:
        return {"finished": 0, "seen": 0}

    def latestOffset(self) -> dict:
        finished, seen = pages_so_far(self.endpoint, self.page_size)
        return {"finished": finished, "seen": seen}

    def partitions(self, start: dict, end: dict) -> list[PagePartition]:
        first, last = start["finished"], end["finished"]
        skip = lambda page: start["seen"] if page == first else 0
        pages = [PagePartition(page * self.page_size, skip(page)) for page in range(first, last)]
        if end["seen"] > skip(last):
            pages.append(PagePartition(last * self.page_size, skip(last), end["seen"]))
        return pages

    def commit(self, end: dict) -> None:
        """Spark's checkpoint keeps the progress."""


class PagedJsonSource(DataSource):
    """``spark.read.format("paged_json").schema(s).option("endpoint", ...).option("total", n).load()``."""

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self):
        raise ValueError("paged_json needs a schema: spark.read.format('paged_json').schema(...)")

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return PagedJsonReader(schema, self.options)

    def streamReader(self, schema: T.StructType) -> DataSourceStreamReader:
        return PagedJsonStreamReader(schema, self.options)


def read_paged_json(
    spark: SparkSession, endpoint: str, schema: T.StructType, total: int, page_size: int = 100
) -> DataFrame:
    """Scan a paged collection of ``total`` items in parallel, one partition per page."""
    spark.dataSource.register(PagedJsonSource)
    return (
        spark.read.format("paged_json")
        .schema(schema)
        .option("endpoint", endpoint)
        .option("total", str(total))
        .option("page_size", str(page_size))
        .load()
    )


def stream_paged_json(spark: SparkSession, endpoint: str, schema: T.StructType, page_size: int = 100) -> DataFrame:
    """Follow a growing paged collection; each finished page is read once, also across restarts."""
    spark.dataSource.register(PagedJsonSource)
    reader = spark.readStream.format("paged_json").schema(schema)
    return reader.option("endpoint", endpoint).option("page_size", str(page_size)).load()


def land_json_pages(df: DataFrame, endpoint: str, page_size: int, order_col: str) -> None:
    """Write a table as landed pages (``startIndex=<i>/`` folders), pages cut by ``order_col`` ranges of ids.

    Rows are assigned to pages by ``order_col div page_size`` (an id-ranged
    collection), so no global ordering is needed.
    """
    from pyspark.sql import functions as F

    page = (F.floor(F.col(order_col) / page_size) * page_size).cast("long")
    bodies = df.groupBy(page.alias("startIndex")).agg(
        F.to_json(
            F.struct(F.collect_list(F.struct(*df.columns)).alias("results")), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
        ).alias("value")
    )
    bodies.repartition("startIndex").write.mode("overwrite").partitionBy("startIndex").text(endpoint)
