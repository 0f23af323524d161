"""Stage raw documents from the document store: schemaless JSON with no version number.

Only ``_id`` and ``update_ts`` are extracted, so new fields in the order system are staged without
a schema change. The store uses Extended JSON: ``{"$oid": text}`` for ids and ``{"$date": text}``
for timestamps.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.canonical import canonical_json
from tiffin.functions.payloads import parse_container
from tiffin.functions.times import read_time, timestamp_ntz_literal
from tiffin.operators.columns import with_columns_once
from tiffin.operators.ranking import latest_per_key
from tiffin.session import Scratch, materialize, run_concurrently
from tiffin.staging.outcome import ExtractStats
from tiffin.storage.warehouse import Table, Warehouse

# Canonical JSON escapes every quote inside a string, so these never match within string values.
_EXTENDED_JSON_OID_PATTERN = r'\{"\$oid":("(?:[^"\\]++|\\.)*+")\}'
_EXTENDED_JSON_DATE_PATTERN = r'\{"\$date":"(\d{4}-\d\d-\d\d)[ T](\d\d:\d\d:\d\d)(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?"\}'


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table for records that are not JSON objects or have no ``_id``."""
    return Table(
        f"quarantine.{table.short_name}", "digest string, raw_text string", ("digest",)
    )


def parse_raw_documents(raw_df: DataFrame) -> DataFrame:
    """Parse a single-column DataFrame into ``object_id``, ``update_ts`` and ``object_value``.

    ``object_value`` is the whole document as canonical JSON, with ``$oid`` and ``$date`` values
    unwrapped and the latter truncated to seconds. Plain strings are unchanged, even if they look
    like timestamps. ``update_ts`` keeps its fractional seconds. Records without a valid key are
    returned in ``raw_text``.
    """

    def extract_field(name: str, wrapper: str) -> Column:
        paths = f"$.{name}['{wrapper}']", f"$.{name}"
        return F.coalesce(
            *[F.try_variant_get("document", path, "string") for path in paths]
        )

    df = with_columns_once(
        raw_df.toDF("text"), {"canonical": canonical_json(F.col("text"))}
    )
    df = with_columns_once(df, {"document": parse_container("canonical", "{")})
    key_cols = {
        "object_id": extract_field("_id", "$oid"),
        "update_ts": read_time(extract_field("update_ts", "$date")),
    }
    unwrapped_json = F.regexp_replace("canonical", _EXTENDED_JSON_OID_PATTERN, "$1")
    return with_columns_once(df, key_cols).select(
        *key_cols,
        F.regexp_replace(unwrapped_json, _EXTENDED_JSON_DATE_PATTERN, '"$1 $2"').alias(
            "object_value"
        ),
        F.expr("if(object_id IS NULL, text, NULL) AS raw_text"),
    )


def upsert_raw_documents(
    warehouse: Warehouse, table: Table, raw_df: DataFrame, cursor: datetime
) -> ExtractStats:
    """Upsert documents whose ``update_ts`` is after ``cursor``, skipping those where it is null.

    Documents are deduplicated by key, keeping the latest. Invalid records are counted as
    rejected and quarantined.
    """
    is_new = F.col("object_id").isNotNull() & (
        F.col("update_ts") > timestamp_ntz_literal(cursor)
    )
    with Scratch():
        df = materialize(
            parse_raw_documents(raw_df).filter(is_new | F.col("raw_text").isNotNull())
        )
        latest_df = latest_per_key(
            df.filter(is_new), ["object_id"], ["update_ts", "object_value"]
        )
        invalid_df = df.select(
            F.sha2("raw_text", 256).alias("digest"), "raw_text"
        ).dropna()
        stats_df = df.agg(
            F.count("*"), F.count("raw_text"), F.max(F.when(is_new, df.update_ts))
        )
        stats, *_ = run_concurrently(
            warehouse.spark,
            stats_df.first,
            lambda: warehouse.upsert(
                table, latest_df.withColumn("change_id", F.lit(None))
            ),
            lambda: warehouse.upsert(
                get_quarantine_table(table), invalid_df.distinct()
            ),
        )
    return ExtractStats(*stats)
