"""Test API, database and file export connectors. Feeds, keys and malformed lines are synthetic.

The database runs in memory, in the same process as the Spark session.
"""

import io
import json
from datetime import date, datetime
from functools import partial
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.errors import PythonException
from tests.support.results import rows_of
from tiffin import Sources
from tiffin.functions.times import day_bounds
from tiffin.plans.fetching import fetch_feeds
from tiffin.sources import fetching, schemas
from tiffin.sources.exports import MALFORMED_LINES, import_documents
from tiffin.sources.pages import COURIER_FEED, FEEDS
from tiffin.staging.loads import stage_and_report
from tiffin.storage.folders import Folder
from tiffin.storage.warehouse import Table


def make_page_fetcher(num_records):
    def fetch_page(_request, offset):
        keys = range(offset, min(offset + 50, num_records))
        return json.dumps({"data": [{"_id": f"c{key:03d}"} for key in keys]})

    return fetch_page


@pytest.mark.parametrize("length", [0, 49, 50, 51, 420])
def test_read_feed_returns_each_record_exactly_once(spark, length):
    records_df = fetching.read_feed(
        spark, COURIER_FEED, make_page_fetcher(length), lanes=3
    )
    positions = rows_of(records_df, "_id", "page_offset", "position")
    assert positions == [
        (f"c{key:03d}", key // 50 * 50, key % 50) for key in range(length)
    ]


def test_pagination_stops_at_first_empty_page(spark):
    def fetch_page(_request, offset):
        return json.dumps([{"_id": str(offset)}] if offset in (0, 100, 150) else [])

    assert rows_of(
        fetching.read_feed(spark, COURIER_FEED, fetch_page, lanes=4), "_id"
    ) == [("0",)]


@pytest.mark.parametrize("answer", [None, '[{"_id": "cut', "null"])
def test_failed_fetch_raises_instead_of_ending_pagination(spark, answer):
    fetch_valid_page = make_page_fetcher(200)

    def fetch_page(request, offset):
        if offset == 100 and answer is None:
            raise TimeoutError("no answer")
        return answer if offset == 100 else fetch_valid_page(request, offset)

    with pytest.raises(PythonException):
        fetching.read_feed(spark, COURIER_FEED, fetch_page, lanes=2)


def test_transient_fetch_failure_is_retried(spark):
    fetch_valid_page = make_page_fetcher(60)
    failed_offsets = set()

    def fetch_page(request, offset):
        if offset not in failed_offsets:
            failed_offsets.add(offset)
            raise TimeoutError("no answer")
        return fetch_valid_page(request, offset)

    assert fetching.read_feed(spark, COURIER_FEED, fetch_page).count() == 60


def test_fetch_feeds_lands_each_page_exactly_once_after_interruptions(
    spark, tmp_path, warehouse, stopping_at, monkeypatch
):
    delivery_counts = {"c000": 1010, "c001": 0, "c002": 50}

    def fetch_deliveries(request, offset):
        restaurant_id = request["restaurant_id"]
        day = request["window_from"].day
        keys = range(offset, min(offset + 50, delivery_counts[restaurant_id]))
        return json.dumps(
            [{"delivery_id": f"{restaurant_id}-{day}-{key}"} for key in keys]
        )

    sources = Sources(spark, str(tmp_path / "landing"))
    fetchers = dict(
        zip(
            FEEDS,
            [make_page_fetcher(3), make_page_fetcher(70), fetch_deliveries],
            strict=True,
        )
    )

    def fetch_day(day):
        start, end = day_bounds(datetime(2024, 3, day, 9))
        build_requests = partial(fetching.delivery_requests, start=start, end=end)
        return rows_of(
            fetch_feeds(sources, fetchers, build_requests, f"day-{day}", 3).drop(
                "window_to"
            )
        )

    with stopping_at("fetches.delivery_pages"):
        fetch_day(1)
    with monkeypatch.context() as patch, pytest.raises(
        AttributeError, match="hand_over"
    ):
        patch.delattr(Folder, "hand_over")
        fetch_day(1)
    day2_pages = fetch_day(2)
    day1_pages = fetch_day(1)

    assert len(day1_pages) == len(day2_pages) == 21 + 1 + 2
    assert day1_pages[20:] == [
        ("c000", datetime(2024, 3, 1), 1000, 10, "c000-1-1000", "c000-1-1009"),
        ("c001", datetime(2024, 3, 1), 0, 0, None, None),
        ("c002", datetime(2024, 3, 1), 0, 50, "c002-1-0", "c002-1-49"),
        ("c002", datetime(2024, 3, 1), 50, 0, None, None),
    ]
    landed_df = sources.read("delivery_pages")
    assert rows_of(
        landed_df, "count(DISTINCT page_id)", "count(*)", "count(DISTINCT sweep_id)"
    ) == [(48, 48, 6)]
    report = stage_and_report(sources, warehouse, schemas.PAGE_TABLES)
    assert [row[-2] for row in report] == [3, 70, 2120]


def test_http_fetcher_sends_pagination_and_date_window_params(monkeypatch):
    calls = []

    def fake_urlopen(request, timeout):
        calls.append(
            (
                dict(parse_qsl(urlsplit(request.full_url).query)),
                request.headers,
                timeout,
            )
        )
        return io.BytesIO(b"[]")

    monkeypatch.setattr(fetching, "urlopen", fake_urlopen)
    fetch_page = fetching.http_fetcher(
        "https://feed.invalid/deliveries", {"Token": "made-up"}, 5
    )
    start, end = day_bounds(datetime(2024, 3, 15, 13, 45))

    assert (
        fetch_page(
            {"restaurant_id": "r 1", "window_from": start, "window_to": end}, 100
        )
        == "[]"
    )
    paging_params = {
        "sort_field": "id",
        "sort_direction": "asc",
        "limit": "50",
        "offset": "100",
    }
    filter_params = {
        "restaurant_id": "r 1",
        "from": "2024-03-15 00:00:00",
        "to": "2024-03-15 23:59:59",
    }
    assert calls == [(paging_params | filter_params, {"Token": "made-up"}, 5)]


def test_malformed_export_lines_are_skipped_and_quarantined(tmp_path, warehouse):
    valid_line = '{"change_id": 1, "_id": "u1", "update_ts": "2024-01-02T03:04:05.000006", "name": ""}'
    malformed_lines = [
        valid_line[:40],
        valid_line + valid_line,
        f"[{valid_line}]",
        '{"change_id": "x", "_id": "u2"}',
    ]
    export_path = tmp_path / "users.jsonl"
    export_path.write_text(
        "\n".join([*malformed_lines, "", valid_line, malformed_lines[0]])
    )

    documents_df = import_documents(warehouse, str(export_path), "user_docs")

    assert rows_of(documents_df) == [
        (1, "u1", datetime(2024, 1, 2, 3, 4, 5, 6), "", None, None)
    ]
    quarantined_counts = dict(
        rows_of(warehouse.read(MALFORMED_LINES), "raw_text", "count")
    )
    assert quarantined_counts == dict(zip(malformed_lines, [2, 1, 1, 1], strict=True))


DAYS_TABLE = Table(
    "cdm.days", "key string, day date, total decimal(14,2)", key=("key", "day")
)
RATES_TABLE = Table("cdm.rates", "key string, rate double", key=("key",))
