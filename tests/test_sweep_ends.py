"""Tests for flagging records past the end of their pagination sweep."""

from tests.support.landings import delivery, make_api_page
from tests.support.results import get_final_plan, rows_of
from tiffin.sources.pages import DELIVERY_FEED, materialize_records, explode_pages


def test_flags_past_end_records_without_shuffle(land, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "8KB"})
    pages = [make_api_page(n, [delivery(f"d{n**9}", "o1")]) for n in range(5000)]
    pages.append(make_api_page(5000, [delivery("late", "o1")], sweep_id=1, offset=50))
    exploded_df = explode_pages(
        land(delivery_pages=pages).read("delivery_pages"), DELIVERY_FEED
    )

    flagged_df = materialize_records(exploded_df.drop("record"), DELIVERY_FEED)

    assert "Exchange hashpartitioning" not in get_final_plan(flagged_df)
    assert rows_of(flagged_df.filter("past_end"), "record_key") == [("late",)]
