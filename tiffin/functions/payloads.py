"""Strict parsing of JSON payloads from external systems.

Parsing directly into structs returns partial results for truncated input, drops a whole array for
one mismatched element and coerces objects to strings. These functions use the variant type instead:
a payload is valid only as a whole, and a field of the wrong type is null without affecting others.
"""

from collections.abc import Callable
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tiffin.functions.times import read_time

# Randomly generated per process and never persisted, so no payload can contain it.
SENTINEL = f"_{token_hex(16)}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
# Two parser limits are not configurable: key length (50,000 characters) and variant size.
_EXCEEDS_PARSER_LIMITS = (
    r'(?s)\A(?=.{50001})(?:.{32000000}|.*?(?<!\\)"(?:[^"\\]|\\.){50001,}+"\s*:)'
)
_JSON_WHITESPACE = " \t\r\n"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``body`` references it."""
    return F.get(F.transform(F.array(value), body), 0)


def parse_json(text: Column | str) -> Column:
    """Parse ``text`` as a variant, or return null unless the entire string is one JSON value.

    Input that exceeds Spark's limits on key length (50,000 characters) or total size fails the
    job instead of being treated as invalid.
    """
    # Spark ignores trailing content after the first value. Wrap the input in an array with a
    # sentinel, which is the second element only if there is no trailing content.
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{SENTINEL}"]'))
    value = let(
        F.from_json(wrapped, "array<variant>", _STRICT_JSON_OPTIONS),
        lambda pair: F.when(F.get(pair, 1).cast("string") == SENTINEL, F.get(pair, 0)),
    )
    limit_error = F.expr("raise_error('a JSON text exceeds the limits of the parser')")
    return F.coalesce(
        value, F.when(F.rlike(text, F.lit(_EXCEEDS_PARSER_LIMITS)), limit_error)
    )


def parse_container(text: Column | str, opening_brackets: str = "{[") -> Column:
    """Like ``parse_json``, but return null unless the value starts with one of ``opening_brackets``."""
    first_char = F.substring(F.btrim(text, F.lit(_JSON_WHITESPACE)), 1, 1)
    return F.when(first_char.isin(*opening_brackets), parse_json(text))


def parse_typed_object(text: Column | str, schema_ddl: str) -> Column:
    """Parse ``text`` as a struct, or return null unless it is one object matching ``schema_ddl``."""
    wrapped = F.concat(F.lit('{"pair":['), text, F.lit(f',{{"{SENTINEL}":true}}]}}'))
    schema = f"pair array<struct<{schema_ddl}, {SENTINEL} boolean>>, _misread string"
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_misread"}

    def unwrap_if_valid(parsed: Column) -> Column:
        record = F.get(parsed["pair"], 0)
        trailer = F.get(parsed["pair"], 1)
        return F.when(
            parsed["_misread"].isNull() & trailer[SENTINEL], record.dropFields(SENTINEL)
        )

    return let(F.from_json(wrapped, schema, options), unwrap_if_valid)


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    type_names = {
        "OBJECT": "object",
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
    }
    sql_to_json_type = F.create_map(
        *[F.lit(name) for pair in type_names.items() for name in pair]
    )
    sql_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.when(value.try_cast("array<variant>").isNotNull(), "array").otherwise(
        F.coalesce(F.try_element_at(sql_to_json_type, sql_type), F.lit("number"))
    )


def json_field(value: Column | str, name: str, data_type: DataType) -> Column:
    """Extract a variant field, or return null if it is missing, null or not castable to ``data_type``.

    String fields accept only JSON strings. Numbers may be quoted, and integers must be whole numbers.
    """
    path = f"$.{name}"
    if isinstance(data_type, ArrayType):
        return F.try_variant_get(value, path, data_type.simpleString())
    text = F.try_variant_get(value, path, "string")
    if isinstance(data_type, StringType):
        actual_type = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
        return F.when(actual_type == "STRING", text)
    if isinstance(data_type, TimestampNTZType):
        return read_time(text)
    if isinstance(data_type, DoubleType):
        # Casting to double would accept 'NaN' and 'Infinity', which are not valid JSON numbers.
        return F.when(text.rlike(r"\d\z"), text.try_cast(data_type))
    if isinstance(data_type, IntegralType):
        decimal_value = text.try_cast("decimal(38,19)")
        integral_value = F.when(
            decimal_value % 1 == 0, decimal_value.try_cast(data_type)
        )
        return F.coalesce(text.try_cast(data_type), integral_value)
    return text.try_cast(data_type)


def json_fields(value: Column | str, schema_ddl: str) -> dict[str, Column]:
    """Extract every field declared in ``schema_ddl`` using ``json_field``."""
    schema = StructType.fromDDL(schema_ddl)
    return {
        field.name: json_field(value, field.name, field.dataType) for field in schema
    }


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))
