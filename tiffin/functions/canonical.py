"""Canonical JSON serialization: equal values produce identical strings.

Keys are sorted by code point at every depth, whitespace is removed, non-ASCII text and nulls are
preserved, and numbers are written exactly, in plain notation without trailing fractional zeros.

A round trip through the variant type handles nearly all of this. Two rare cases need
post-processing, which runs only on the affected rows: numbers with an exponent or over 38 digits
become doubles, and keys sort by UTF-16 code unit, which puts emoji before U+E000 to U+FFFF.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, StructType

from tiffin.functions.payloads import SENTINEL, let, parse_json

# Prefix for escaped numbers. The Unicode noncharacter triggers post-processing for the row.
NUMBER_MARKER = f"\ufdd0{SENTINEL}"
_MAX_BMP_CHAR = "\uffff"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+(?![\deE])"
_SAFE_NUMBER = r"-?[\d.]{1,38}+(?![\d.eE])"
_MAY_HAVE_UNSAFE_NUMBER = r"[:,\[]\s*+-?\d(?:[\d.]*+[eE]|[\d.]{38})"
_NEXT_UNSAFE_NUMBER = (
    rf'\G((?:{_STRING}|{_SAFE_NUMBER}|[^"\d-]++)*+)({_NUMBER})(?!\s*:)'
)
_SURROGATE_PAIR = r"[\x{10000}-\x{10FFFF}]"

_TO_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def canonical_json(text: Column) -> Column:
    """Convert a JSON string to canonical form, or return null if it is not valid JSON.

    Fails the job if a number's plain notation would not fit in a string.
    """
    return to_canonical_json(parse_json(escape_unsafe_numbers(text)))


def escape_unsafe_numbers(text: Column) -> Column:
    """Quote and mark numbers that a variant would round, so ``to_canonical_json`` can restore them."""
    escaped = F.regexp_replace(text, _NEXT_UNSAFE_NUMBER, f'$1"{NUMBER_MARKER}$2"')
    may_need_escaping = F.concat(F.lit("["), text).rlike(_MAY_HAVE_UNSAFE_NUMBER)
    return F.when(may_need_escaping, escaped).otherwise(text)


def to_canonical_json(value: Column | str) -> Column:
    """Serialize a variant, or any part of one, parsed from ``escape_unsafe_numbers`` output."""

    def postprocess(text: Column) -> Column:
        # In UTF-8, exactly the characters U+E000 to U+FFFF start with one of these two bytes.
        encoded = text.cast("binary")
        may_need_fix = F.contains(encoded, F.lit(b"\xee")) | F.contains(
            encoded, F.lit(b"\xef")
        )
        return F.when(
            may_need_fix, _restore_numbers(_sort_by_code_point(text))
        ).otherwise(text)

    return let(F.to_json(value), postprocess)


def to_canonical_document(schema: StructType) -> Column:
    """Serialize the columns in ``schema`` as a canonical JSON object, truncating timestamps to seconds."""
    names = sorted(schema.names)
    fields = [
        _canonicalize_value(F.col(name), schema[name].dataType).alias(name)
        for name in names
    ]
    return F.to_json(F.struct(*fields), _TO_JSON_OPTIONS)


def _canonicalize_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        names = sorted(data_type.names)
        fields = [
            _canonicalize_value(value[name], data_type[name].dataType).alias(name)
            for name in names
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _canonicalize_value(element, data_type.elementType)
        )
    if isinstance(data_type, DecimalType):
        # Decimals serialize at their declared scale; casting to variant drops trailing zeros.
        return value.cast("variant")
    return value


def _sort_by_code_point(text: Column) -> Column:
    # Escape existing U+FFFF with a trailing "!" so it is distinct from the prefix and sorts before it.
    escaped = F.replace(text, F.lit(_MAX_BMP_CHAR), F.lit(f"{_MAX_BMP_CHAR}!"))
    prefixed = F.regexp_replace(escaped, _SURROGATE_PAIR, f"{_MAX_BMP_CHAR}$0")
    sorted_json = F.to_json(
        F.from_json(prefixed, "variant", {"maxNestingDepth": str(2**31 - 1)})
    )
    return F.regexp_replace(
        sorted_json, f"{_MAX_BMP_CHAR}({_SURROGATE_PAIR})|({_MAX_BMP_CHAR})!", "$1$2"
    )


def _restore_numbers(text: Column) -> Column:
    def restore_segment(segment: Column, index: Column) -> Column:
        number = let(F.substring_index(segment, '"', 1), _to_plain_notation)
        suffix = F.substr(segment, F.instr(segment, '"') + 1)
        return F.when(index == 0, segment).otherwise(F.concat(number, suffix))

    return F.array_join(
        F.transform(F.split(text, f'"{NUMBER_MARKER}'), restore_segment), ""
    )


def _to_plain_notation(number: Column) -> Column:
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(number, r"(-?)(\d+)\.?(\d*)[eE]?(.*)", group)
        for group in (1, 2, 3, 4)
    )
    shift = F.when(exponent == "", 0).otherwise(exponent.cast("int"))
    digits = F.concat(
        F.repeat(F.lit("0"), -shift),
        integer_part,
        fraction,
        F.repeat(F.lit("0"), shift),
    )
    decimal_text = F.overlay(
        digits, F.lit("."), F.length(integer_part) + F.greatest(shift, F.lit(0)) + 1, 0
    )
    trimmed = F.regexp_replace(
        F.rtrim(F.btrim(decimal_text, F.lit("0")), F.lit(".")), r"\A\.", "0."
    )
    return F.when(number.rlike(r"\A[-0.]*+[1-9]"), F.concat(sign, trimmed)).otherwise(
        "0"
    )
