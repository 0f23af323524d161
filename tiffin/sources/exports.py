"""Import a document collection that was exported as JSON-lines files."""

from pyspark.sql import DataFrame

from tiffin.functions.payloads import parse_typed_object
from tiffin.operators.columns import with_columns_once
from tiffin.session import materialize
from tiffin.sources import schemas
from tiffin.storage.warehouse import Table, Warehouse

MALFORMED_LINES = Table(
    "quarantine.export_lines",
    "file string, raw_text string, count bigint",
    ("file", "raw_text"),
)


def import_documents(warehouse: Warehouse, path: str, collection: str) -> DataFrame:
    """Parse the valid lines under ``path`` into documents with the collection's declared schema.

    A line is malformed if it is not exactly one JSON object, or if a field has the wrong type.
    Malformed lines are quarantined with their raw text and file path, never partially imported.
    """
    lines = warehouse.spark.read.text(path).selectExpr(
        "value", "_metadata.file_path AS file"
    )
    document = parse_typed_object("value", schemas.SCHEMAS_BY_TABLE[collection])
    parsed = with_columns_once(
        lines.filter("trim(value) != ''"), {"document": document}
    )
    validated = materialize(
        parsed.selectExpr(
            "file", "document", "if(document IS NULL, value, NULL) AS raw_text"
        )
    )
    malformed = (
        validated.filter("raw_text IS NOT NULL").groupBy("file", "raw_text").count()
    )
    warehouse.upsert(MALFORMED_LINES, malformed)
    return validated.filter("raw_text IS NULL").select("document.*")


def summarise_order_versions(versions: DataFrame) -> DataFrame:
    """Return one row per imported order version, with its item count and exact item total."""
    items_total = """aggregate(
        order_items,
        cast(0 AS decimal(29,5)),
        (total, item) -> cast(total + coalesce(item.price * item.quantity, 0) AS decimal(29,5))
    )"""
    return versions.selectExpr(
        "change_id",
        "_id AS order_key",
        "update_ts",
        "final_status",
        "date",
        "restaurant.id AS restaurant_id",
        "coalesce(array_size(order_items), 0) AS item_count",
        f"coalesce({items_total}, 0) AS items_total",
    ).distinct()
