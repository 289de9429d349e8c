"""The paged remote source: records addressed by offset, served page by page.

``PagedSource`` is a Python Data Source (format ``paged``) with one input partition per page or per run
of pages, so pages are fetched in parallel on the executors. What serves the pages is pluggable through a small
JSON fetcher description:

* ``{"kind": "http", "url": ...}``: a REST endpoint taking ``offset`` and ``size`` and returning a
  JSON array (any status but 200 fails the page, and so the read);
* ``{"kind": "table", "path": ...}``: a Parquet snapshot of the remote with ``row_offset`` and
  ``record`` columns, read with a row filter on the executor.

Each output row is (page_start, row_offset, record) with the record's raw JSON text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "page_start bigint, row_offset bigint, record string"


def raw_elements(text: str) -> list[str]:
    """The elements of a JSON array, each with the text it has there."""
    decoder, found = json.JSONDecoder(), []
    if not isinstance(json.loads(text), list):
        raise ValueError("a page must be a JSON array")
    at = text.index("[") + 1
    while True:
        while text[at] in " \t\r\n,":
            at += 1
        if text[at] == "]":
            return found
        end = decoder.raw_decode(text, at)[1]
        found.append(text[at:end])
        at = end


def table_rows(fetcher: dict, start: int, end: int) -> Iterator[tuple[int, str]]:
    """Records [start, end) of a table snapshot as (row_offset, raw JSON text), read in small batches and in no fixed order."""
    import pyarrow.dataset as ds

    offset = ds.field("row_offset")
    scan = ds.dataset(fetcher["path"], format="parquet").scanner(
        ["row_offset", "record"], (offset >= start) & (offset < end), batch_size=4096, batch_readahead=1, fragment_readahead=1
    )
    for batch in scan.to_batches():
        yield from zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())


def fetch_page(fetcher: dict, offset: int, size: int) -> list[tuple[int, str]]:
    """Records [offset, offset + size) as (row_offset, raw JSON text), in offset order."""
    kind = fetcher.get("kind")
    if kind == "table":
        return sorted(table_rows(fetcher, offset, offset + size))
    if kind == "http":
        import urllib.parse
        import urllib.request

        query = urllib.parse.urlencode({"offset": offset, "size": size})
        sep = "&" if "?" in fetcher["url"] else "?"
        with urllib.request.urlopen(f"{fetcher['url']}{sep}{query}", timeout=fetcher.get("timeout", 120)) as resp:
            if resp.status != 200:
                raise RuntimeError(f"page at offset {offset} failed with status {resp.status}")
            records = raw_elements(resp.read().decode("utf-8"))
        return [(offset + i, record) for i, record in enumerate(records)]
    raise ValueError(f"unknown fetcher kind {kind!r}")


def next_offset(fetcher: dict, offset: int) -> int | None:
    """The offset of the first record at or after ``offset``; None behind the last one."""
    if fetcher.get("kind") == "table":
        import pyarrow.compute as pc
        import pyarrow.dataset as ds

        scan = ds.dataset(fetcher["path"], format="parquet").scanner(["row_offset"], ds.field("row_offset") >= offset)
        smallest = (pc.min(batch.column(0)).as_py() for batch in scan.to_batches() if len(batch))
        return min(smallest, default=None)
    return next((at for at, _ in fetch_page(fetcher, offset, 1)), None)


class PagePartition(InputPartition):
    """Consecutive pages of the remote: offsets [start, end)."""

    def __init__(self, start: int, end: int):
        super().__init__((start, end))
        self.start, self.end = start, end


class PagedReader(DataSourceReader):
    """Reads ``pages_per_task`` consecutive pages per input partition."""

    def __init__(self, options: dict):
        self.fetcher = json.loads(options["fetcher"])
        self.start = int(options.get("start", 0))
        self.page_size = int(options.get("page_size", 1000))
        self.pages = int(options.get("pages", 1))
        self.pages_per_task = int(options.get("pages_per_task", 1))

    def partitions(self):
        end, step = self.start + self.pages * self.page_size, self.pages_per_task * self.page_size
        return [PagePartition(at, min(at + step, end)) for at in range(self.start, end, step)]

    def read(self, partition):
        if self.fetcher.get("kind") == "table":
            # One scan for all pages, since each scan decodes whole row groups.
            for offset, record in table_rows(self.fetcher, partition.start, partition.end):
                yield (offset - (offset - self.start) % self.page_size, offset, record)
            return
        for start in range(partition.start, partition.end, self.page_size):
            # A service may answer with fewer records than asked for; only an empty answer ends the page.
            offset, end = start, start + self.page_size
            while offset < end and (rows := fetch_page(self.fetcher, offset, end - offset)):
                for offset, record in rows:
                    yield (start, offset, record)
                offset += 1


class PagedSource(DataSource):
    """Reads ``pages`` consecutive pages of ``page_size`` records from ``start``."""

    @classmethod
    def name(cls):
        return "paged"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return PagedReader(self.options)


def register(spark) -> None:
    """Make the paged source available to ``spark.read.format('paged')``."""
    spark.dataSource.register(PagedSource)


def read_pages(spark, fetcher: dict, start: int, page_size: int, pages: int, pages_per_task: int = 1):
    """A DataFrame of ``pages`` pages from ``start`` (lazy; ``pages_per_task`` pages per partition)."""
    register(spark)
    return (
        spark.read.format("paged")
        .option("fetcher", json.dumps(fetcher))
        .option("start", str(start))
        .option("page_size", str(page_size))
        .option("pages", str(pages))
        .option("pages_per_task", str(pages_per_task))
        .load()
    )
