"""The live station feed as a parallel, paged Spark data source.

The reader first asks the feed for ``total_count``, then plans one request per page (offsets 0,
100, 200, ...; the last page is short), so the pages are fetched by the executors in parallel.
Pages are asked for in order of station number: without an order, records can move between pages
while they are read. Records are returned in the shape of ``decode_feed_records`` (without page
landing columns). A page that can't be had gives one row with its offset and no record.

The transport is chosen by option: ``http`` requests ``<url>?limit=<n>&offset=<k>&order_by=number``
and reads the JSON body. ``file`` serves the answers of any number of feeds from a folder:
``totals`` holds a line ``<feed>,<total_count>`` for each, and every page is a document of its own,
``pages/feed=<feed>/page_offset=<k>/part-...``. A task opens only its own pages, through Arrow's file
systems, so the folder may lie on a local disk, HDFS or an object store. Usage::

    spark.dataSource.register(PagedFeedDataSource)
    spark.read.format("paged_station_feed").option("url", url).load()
"""

from __future__ import annotations

import json
import urllib.request
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = ("feed string, page_offset int, record_index int, total_count int, number bigint, name string, address string, "
          "lon double, lat double, status string, bike_stands int, available_bike_stands int, "
          "available_bikes int, last_update_text string")


def page_offsets(total_count: int, page_size: int) -> list[tuple[int, int]]:
    """(offset, limit) of every page: pages of ``page_size``, the last one short; none when empty."""
    return [(off, min(page_size, total_count - off)) for off in range(0, max(total_count, 0), page_size)]


def _stored(folder: str) -> str | None:
    """The text of the files that Spark wrote to a folder; None if there is no such folder."""
    files, path = fs.FileSystem.from_uri(folder if ":" in folder.split("/")[0] else f"file://{folder}")
    found = files.get_file_info(fs.FileSelector(path, allow_not_found=True))
    parts = sorted(f.path for f in found if f.base_name.startswith("part-"))
    return "".join(files.open_input_stream(p).read().decode("utf-8") for p in parts) if parts else None


def fetch_page(options: dict, feed: str, offset: int, limit: int) -> dict | None:
    """One page of the feed as a dict ``{"total_count": N, "results": [...]}``; None if it is lost."""
    if options.get("transport", "http") == "file":
        text = _stored(f"{options['path']}/pages/feed={feed}/page_offset={offset}")
        return None if text is None else json.loads(text)
    url = f"{options['url']}?limit={limit}&offset={offset}&order_by=number"
    with urllib.request.urlopen(url, timeout=float(options.get("timeout", "30"))) as resp:
        return json.loads(resp.read().decode("utf-8"))


def feed_totals(options: dict) -> list[tuple[str, int]]:
    """Each feed with the number of records that it declares."""
    if options.get("transport", "http") == "file":
        lines = (_stored(f"{options['path']}/totals") or "").split()
        return sorted((feed, int(total)) for feed, total in (line.rsplit(",", 1) for line in lines))
    return [("", int((fetch_page(options, "", 0, 1) or {}).get("total_count") or 0))]


def _num(value, kind):
    if value is None:
        return None
    try:
        return kind(value)
    except (TypeError, ValueError):
        return None


@dataclass
class PagePartition(InputPartition):
    pages: list[tuple[str, int, int]]


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.page_size = int(self.options.get("page_size", "100"))
        self.pages_per_task = int(self.options.get("pages_per_task", "1"))

    def partitions(self):
        pages = [(feed, off, lim) for feed, total in feed_totals(self.options) for off, lim in page_offsets(total, self.page_size)]
        return [PagePartition(pages[i:i + self.pages_per_task]) for i in range(0, len(pages), self.pages_per_task)]

    def read(self, partition: PagePartition):
        for feed, offset, limit in partition.pages:
            page = fetch_page(self.options, feed, offset, limit)
            if page is None:
                yield (feed, offset, *[None] * 12)
                continue
            total = _num(page.get("total_count"), int)
            for i, rec in enumerate(page.get("results") or []):
                pos = rec.get("position") or {}
                yield (feed, offset, i, total, _num(rec.get("number"), int), rec.get("name"), rec.get("address"),
                       _num(pos.get("lon"), float), _num(pos.get("lat"), float), rec.get("status"),
                       _num(rec.get("bike_stands"), int), _num(rec.get("available_bike_stands"), int),
                       _num(rec.get("available_bikes"), int), rec.get("last_update"))


class PagedFeedDataSource(DataSource):
    @classmethod
    def name(cls):
        return "paged_station_feed"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return PagedFeedReader(self.options)
