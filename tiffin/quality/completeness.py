"""Completeness audits that detect data the incremental loads may have missed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import timestamp_ntz_literal
from tiffin.operators import running
from tiffin.operators.columns import union_all
from tiffin.operators.lookup import lookup_join
from tiffin.session import materialize
from tiffin.sources.landing import Sources
from tiffin.sources.pages import FEEDS, PAGE_SIZE, last_page_offset, parse_pages
from tiffin.storage.cursors import INITIAL_TIME_CURSOR


def find_late_versions(versions: DataFrame) -> DataFrame:
    """Return versions with a null timestamp or one that the cursor may already have passed.

    ``versions`` is a ``Sources.version_log``. ``cursor_ts`` is the maximum timestamp of earlier
    arrivals, and ``superseded`` indicates whether the document has a later version.
    """
    with_cursor = running.add_running_aggregates(
        versions, ["source"], ["change_id"], cursor_ts=running.running_max("update_ts")
    ).withColumn(
        "cursor_ts", F.greatest("cursor_ts", timestamp_ntz_literal(INITIAL_TIME_CURSOR))
    )
    document_key = ["source", "object_id"]
    last_changes = with_cursor.groupBy(*document_key).agg(
        F.max("change_id").alias("last_change")
    )
    late_versions = with_cursor.filter("update_ts IS NULL OR update_ts <= cursor_ts")
    return lookup_join(late_versions, last_changes, document_key).selectExpr(
        *versions.columns, "cursor_ts", "change_id < last_change AS superseded"
    )


def audit_pagination(sources: Sources) -> DataFrame:
    """Check that each feed's pagination sweeps reached the last page with no missing offsets."""
    sweep_key = ["feed", "sweep_id"]
    pages = union_all(
        parse_pages(sources.read_for_parsing(feed.source)).select(
            F.lit(feed.source).alias("feed"),
            "sweep_id",
            "page_offset",
            "failure",
            last_page_offset(feed).alias("ending"),
        )
        for feed in FEEDS
    )
    offset_stats = materialize(
        pages.groupBy(*sweep_key, "page_offset").agg(
            F.count("*").alias("tries"),
            F.count("failure").alias("failures"),
            F.min("ending").alias("ending"),
        )
    )
    sweep_bounds = offset_stats.groupBy(*sweep_key).agg(
        F.min("ending").alias("end_offset"),
        F.coalesce(F.min("ending"), F.max("page_offset")).alias("reach"),
    )
    is_expected = f"page_offset BETWEEN 0 AND reach AND page_offset % {PAGE_SIZE} = 0"
    is_fetched = f"{is_expected} AND failures < tries"
    expected_count = f"if(reach < 0, 0, reach DIV {PAGE_SIZE} + 1)"
    return (
        lookup_join(offset_stats, sweep_bounds, sweep_key)
        .groupBy(*sweep_key)
        .agg(
            F.sum("tries").alias("pages"),
            F.sum("failures").alias("pages_failed"),
            F.min("end_offset").alias("end_offset"),
            F.expr(f"max({expected_count}) - count_if({is_fetched})").alias(
                "offsets_missing"
            ),
            F.expr("sum(if(page_offset > end_offset, tries, 0))").alias(
                "pages_past_end"
            ),
        )
        .selectExpr("*", "end_offset IS NOT NULL AND offsets_missing = 0 AS complete")
    )
