"""Paginate a live feed on the executors, using a caller-supplied fetch function.

The function returns a page's body or raises. An exception, or a body that is not a JSON list or
object, is retried and then fails the job; it is never treated as the end of the feed.
"""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from datetime import UTC, datetime, timedelta
from itertools import batched, count, islice
from typing import Any
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffin.functions.times import timestamp_ntz_literal
from tiffin.operators.columns import conform_to_schema
from tiffin.operators.lookup import lookup_join
from tiffin.operators.running import add_row_numbers
from tiffin.session import Scratch, materialize
from tiffin.sources import schemas
from tiffin.sources.landing import Sources
from tiffin.sources.pages import IS_RECORD, PAGE_SIZE, Feed, explode_pages_as_json
from tiffin.storage.folders import FULL, Folder, LoadFolders

# Takes a request's columns and an offset, and returns the body of that page.
FetchPage = Callable[[dict[str, Any], int], str]

_RESPONSE_SCHEMA = "page_offset bigint, fetched_at timestamp_ntz, http_status int, body string, _ends boolean"
_PAGES_PER_BATCH = 200
# Seconds to wait before each retry of a page.
_RETRY_DELAYS = (0.2, 1.0)
# Most sweeps end within this many pages and are not worth parallelizing.
_INITIAL_PAGES = 2


def http_fetcher(
    url: str, headers: Mapping[str, str], timeout: float = 30
) -> FetchPage:
    """Build a function that fetches pages in key order from the delivery service at ``url``."""

    def fetch_page(request: dict[str, Any], offset: int) -> str:
        # The service's query parameters. Its time range is inclusive, with second precision.
        query = {
            "sort_field": "id",
            "sort_direction": "asc",
            "limit": PAGE_SIZE,
            "offset": offset,
        }
        if "restaurant_id" in request:
            query["restaurant_id"] = request["restaurant_id"]
            query["from"] = request["window_from"].isoformat(" ", "seconds")
            query["to"] = (request["window_to"] - timedelta.resolution).isoformat(
                " ", "seconds"
            )
        http_request = Request(f"{url}?{urlencode(query)}", headers=dict(headers))
        with urlopen(http_request, timeout=timeout) as response:
            return response.read().decode()

    return fetch_page


def build_list_request(spark: SparkSession) -> DataFrame:
    """Build the single, parameterless request that paginates an entire list feed."""
    return spark.range(1).toDF("sweep_id")


def delivery_requests(
    restaurants: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Build one request per ``restaurant_id`` for orders in ``[start, end)``."""
    window = timestamp_ntz_literal(start).alias("window_from"), timestamp_ntz_literal(
        end
    ).alias("window_to")
    return restaurants.select("restaurant_id", *window)


def fetch_pages(
    requests: DataFrame,
    fetch_page: FetchPage,
    ends_below: int = 1,
    lanes: int | None = None,
) -> DataFrame:
    """Paginate each request through its first page with fewer than ``ends_below`` records.

    ``requests`` may have any parameter columns, and each row is assigned a ``sweep_id``. Page
    counts are unknown up front, so a sweep that continues past its initial pages is split across
    ``lanes`` tasks (default: one per core). Each fetches every n-th page until it hits an end page.
    """
    cores = requests.sparkSession.sparkContext.defaultParallelism
    lanes = lanes or cores
    sweeps = materialize(
        requests.withColumn("sweep_id", F.monotonically_increasing_id())
    )

    def fetch(request_df: DataFrame, stride: int, limit: int | None) -> DataFrame:
        # Materialize the responses, since a live feed may return different data on recomputation.
        return materialize(
            _paginate(
                request_df.repartition(cores), fetch_page, ends_below, stride, limit
            )
        )

    initial_pages = fetch(sweeps.withColumn("_page", F.lit(0)), 1, _INITIAL_PAGES)
    unfinished = initial_pages.where(
        f"NOT _ends AND page_offset = {(_INITIAL_PAGES - 1) * PAGE_SIZE}"
    )
    start_page_expr = (
        f"explode(sequence({_INITIAL_PAGES}, {_INITIAL_PAGES + lanes - 1})) AS _page"
    )
    fetched = initial_pages.union(
        fetch(unfinished.selectExpr(*sweeps.columns, start_page_expr), lanes, None)
    )
    end_offsets = (
        fetched.where("_ends")
        .groupBy("sweep_id")
        .agg(F.min("page_offset").alias("_end"))
    )
    # Join the bodies by page rather than by sweep to avoid skew: one sweep may be the whole feed.
    join_keys = ["sweep_id", "page_offset"]
    past_end = lookup_join(fetched.select(join_keys), end_offsets, "sweep_id").where(
        "page_offset > _end"
    )
    return fetched.join(past_end, join_keys, "left_anti").drop("_ends")


def read_feed(
    spark: SparkSession, feed: Feed, fetch_page: FetchPage, lanes: int | None = None
) -> DataFrame:
    """Read every record up to a feed's first empty page, with its page offset and position."""
    pages = fetch_pages(build_list_request(spark), fetch_page, lanes=lanes)
    return (
        explode_pages_as_json(pages, feed)
        .where(IS_RECORD)
        .selectExpr(
            f"record_key AS {feed.key_field}", "page_offset", "position", "record_text"
        )
    )


def land_feed(
    sources: Sources,
    feed: Feed,
    requests: DataFrame,
    fetch_page: FetchPage,
    run: str,
    lanes: int | None = None,
) -> DataFrame:
    """Fetch ``requests`` idempotently under the name ``run``, and return the landed pages.

    Page ids continue from the feed's raw table. Pages are written to a separate folder and moved
    into the table only once the write is complete. Retrying an interrupted run therefore refetches
    or moves the remaining files, and retrying a completed run is a no-op. Concurrent runs on the
    same feed are not supported.
    """
    table_folder = Folder(sources.spark, sources.path(feed.source))
    table_folder.create()
    runs_folder = Folder(sources.spark, sources.folder) / "fetches" / feed.source
    # Finish any interrupted moves first, because those files contain already allocated page ids.
    for attempt in runs_folder.holding("*/*/*.parquet"):
        _move_pages(attempt, table_folder)

    attempts = LoadFolders(runs_folder / run)
    if not attempts.last_change():
        max_page_id = sources.read(feed.source).agg(F.max("page_id")).first()[0] or 0
        page_id = F.col("_earlier") + max_page_id + 1
        id_columns = {
            "page_id": page_id,
            "sweep_id": page_id - F.expr(f"page_offset DIV {PAGE_SIZE}"),
        }
        schema = StructType.fromDDL(schemas.SCHEMAS_BY_TABLE[feed.source])
        attempt = attempts.next(FULL)
        with Scratch():
            fetched = fetch_pages(requests, fetch_page, feed.ends_below, lanes)
            pages = add_row_numbers(
                fetched, ["sweep_id", "page_offset"], "_earlier"
            ).withColumns(id_columns)
            conform_to_schema(pages, schema).write.parquet(attempt.folder.path)
            attempt.folder.create_file(
                f"_PAGES-{max_page_id + 1}-{max_page_id + pages.count()}", b""
            )
        attempt.folder.mark_complete()
        _move_pages(attempt.folder, table_folder)
        attempts = LoadFolders(runs_folder / run)

    file_names = attempts.load(attempts.last_change(), FULL).folder.names()
    _, first_id, last_id = next(
        name for name in file_names if name.startswith("_PAGES-")
    ).split("-")
    return sources.read(feed.source).where(f"page_id BETWEEN {first_id} AND {last_id}")


def _move_pages(attempt_folder: Folder, table_folder: Folder) -> None:
    if attempt_folder.is_complete():
        for name in attempt_folder.names():
            if name.endswith(".parquet"):
                attempt_folder.hand_over(name, table_folder)


def _paginate(
    request_df: DataFrame,
    fetch_page: FetchPage,
    ends_below: int,
    stride: int,
    limit: int | None,
) -> DataFrame:
    """Fetch up to ``limit`` pages per request, starting at ``_page`` in steps of ``stride``."""
    schema = StructType(
        [*request_df.drop("_page").schema, *StructType.fromDDL(_RESPONSE_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def fetch_once(request: dict, offset: int) -> dict:
        body = fetch_page(request, offset)
        page = json.loads(body)
        if not isinstance(page, list | dict):
            raise ValueError("a page must be a JSON list or object")
        candidates = (
            [page] if isinstance(page, list) else [page.get("data"), page.get("result")]
        )
        record_count = next(
            (len(records) for records in candidates if isinstance(records, list)), 0
        )
        response = {
            "page_offset": offset,
            "fetched_at": datetime.now(UTC).replace(tzinfo=None),
        }
        return dict(
            request,
            **response,
            http_status=200,
            body=body,
            _ends=record_count < ends_below,
        )

    def fetch_with_retries(request: dict, offset: int) -> dict:
        for delay in _RETRY_DELAYS:
            try:
                return fetch_once(request, offset)
            except Exception:
                time.sleep(delay)
        return fetch_once(request, offset)

    def iter_pages(request: dict) -> Iterator[dict]:
        for offset in islice(
            count(request.pop("_page") * PAGE_SIZE, stride * PAGE_SIZE), limit
        ):
            yield (page := fetch_with_retries(request, offset))
            if page["_ends"]:
                return

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requests = (request for batch in batches for request in batch.to_pylist())
        pages = (page for request in requests for page in iter_pages(request))
        for page_batch in batched(pages, _PAGES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(page_batch), arrow_schema)

    return request_df.mapInArrow(fetch_partition, schema)
