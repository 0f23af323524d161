"""Extract records from the responses of a paginated feed.

A sweep is one pagination pass over offsets 0, 50, 100 and so on. Its pages may fail, be duplicated
or fall past its end, and the records are wrapped in one of several response envelopes.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tiffin.functions.canonical import (
    NUMBER_MARKER,
    to_canonical_json,
    escape_unsafe_numbers,
)
from tiffin.functions.payloads import json_field, parse_container
from tiffin.operators.columns import with_columns_once
from tiffin.operators.lookup import lookup_join
from tiffin.operators.ranking import latest_per_key
from tiffin.session import materialize
from tiffin.sources import schemas

PAGE_SIZE = 50
MAX_KEY_LENGTH = 255

# SQL predicates on the output of ``explode_pages``.
IS_FIRST_ROW_OF_PAGE = "position <= 0"
IS_RECORD = "position >= 0"
HAS_VALID_KEY = f"coalesce(length(record_key), 0) BETWEEN 1 AND {MAX_KEY_LENGTH}"


class Feed(NamedTuple):
    """A paginated feed. A successful page with fewer than ``ends_below`` records ends a sweep."""

    source: str
    key_field: str
    record_schema: str
    ends_below: int

    def fields(self, *names: str) -> dict[str, Column]:
        """Extract the named fields from the variant column ``record`` as their declared types."""
        schema = StructType.fromDDL(self.record_schema)
        return {
            name: json_field("record", name, schema[name].dataType) for name in names
        }


RESTAURANT_FEED = Feed("restaurant_pages", "_id", schemas.LIST_RECORD, ends_below=1)
COURIER_FEED = Feed("courier_pages", "_id", schemas.LIST_RECORD, ends_below=1)
DELIVERY_FEED = Feed(
    "delivery_pages", "delivery_id", schemas.DELIVERY_RECORD, ends_below=PAGE_SIZE
)
FEEDS = (RESTAURANT_FEED, COURIER_FEED, DELIVERY_FEED)


def parse_pages(pages: DataFrame, body: str = "body") -> DataFrame:
    """Parse each page once into ``records`` and ``record_count``.

    The records are the body if it is a list, else its ``data`` list, else its ``result`` list.
    A failed page has no records; ``failure`` holds the reason and ``raw_body`` the original text.
    """
    parsed = with_columns_once(
        pages, {"_json": F.when(F.expr("http_status = 200"), parse_container(body))}
    )
    candidates = [
        F.try_variant_get("_json", path, "array<variant>")
        for path in ("$", "$.data", "$.result")
    ]
    with_records = with_columns_once(parsed, {"records": F.coalesce(*candidates)})
    return with_records.selectExpr(
        "* EXCEPT (_json, body, http_status)",
        "if(records IS NULL, 0, size(records)) AS record_count",
        "if(_json IS NULL, if(http_status = 200, 'bad_json', 'http_error'), NULL) AS failure",
        "if(_json IS NULL, body, NULL) AS raw_body",
    )


def explode_pages(
    pages: DataFrame, feed: Feed, *fields: str, body: str = "body"
) -> DataFrame:
    """Return one row per ``record``, with ``position``, ``record_key``, ``fields`` and page columns.

    A page without records still produces one row, at position -1, so that it can be tracked.
    """
    exploded = parse_pages(pages, body).selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) AS (position, record)"
    )
    with_position = exploded.withColumn("position", F.expr("coalesce(position, -1)"))
    key = json_field("record", feed.key_field, StringType())
    return with_columns_once(with_position, {"record_key": key}).withColumns(
        feed.fields(*fields)
    )


def explode_pages_as_json(pages: DataFrame, feed: Feed) -> DataFrame:
    """Apply ``explode_pages`` and serialize each record as canonical JSON in ``record_text``."""
    escaped = with_columns_once(
        pages, {"_shielded": escape_unsafe_numbers(F.col("body"))}
    )
    exploded = explode_pages(escaped, feed, body="_shielded")
    # A number is not a valid key, even if escaping has converted it to a string.
    key = F.when(~F.col("record_key").startswith(NUMBER_MARKER), F.col("record_key"))
    columns = {"record_key": key, "record_text": to_canonical_json("record")}
    return exploded.withColumns(columns).drop("record", "_shielded")


def last_page_offset(feed: Feed) -> Column:
    """Return the offset of a parsed page if it ends a sweep, else null."""
    return F.expr(
        f"if(failure IS NULL AND record_count < {feed.ends_below}, page_offset, NULL)"
    )


def find_sweep_end_offsets(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Find the ``ending`` offset of each sweep with pages past it, from parsed or exploded pages."""
    return (
        parsed.groupBy("sweep_id")
        .agg(
            F.min(last_page_offset(feed)).alias("ending"),
            F.max("page_offset").alias("furthest"),
        )
        .filter("furthest > ending")
        .drop("furthest")
    )


def flag_past_end(df: DataFrame, end_offsets: DataFrame) -> DataFrame:
    """Add ``past_end``: whether the row's page is after its sweep's ``ending`` in ``end_offsets``."""
    return lookup_join(df, end_offsets, "sweep_id", "left").selectExpr(
        "* EXCEPT (ending)", "coalesce(page_offset > ending, false) AS past_end"
    )


def materialize_records(exploded: DataFrame, feed: Feed) -> DataFrame:
    """Materialize the exploded rows of complete sweeps and add the ``past_end`` flag."""
    records = materialize(exploded)
    # Few sweeps run past their end. Materialize the end offsets so Spark knows they are small;
    # otherwise every consumer shuffles all the records.
    return flag_past_end(
        records,
        materialize(find_sweep_end_offsets(records.filter(IS_FIRST_ROW_OF_PAGE), feed)),
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep the last fetched record for each valid key, ignoring pages past a sweep's end."""
    valid_records = records.filter(f"NOT past_end AND {HAS_VALID_KEY}")
    return latest_per_key(valid_records, ["record_key"], ["page_id", "position"])


def get_latest_records(pages: DataFrame, feed: Feed, *fields: str) -> DataFrame:
    """Extract the latest record for each key from raw pages, with the requested ``fields``."""
    exploded = explode_pages(pages, feed, *fields).drop("record", "raw_body")
    return deduplicate_records(materialize_records(exploded, feed))
