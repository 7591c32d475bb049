"""Strictly typed access to JSON text, built on Spark's VARIANT type.

`from_json` coerces between types and cannot distinguish a missing key from a null. This module
parses each string once, unpacks it into a schema with VARIANT leaves, and then reads each leaf as
its target type. A missing key is SQL NULL, a JSON null is a variant null, and a value of the wrong
JSON type is never coerced.

VARIANT would convert a number with an exponent or more than 38 digits to a double. To preserve
precision, such a number is parsed as a string wrapped in sentinel markers, which identify it when
it is read or serialized.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    explode_outer,
    is_variant_null,
    length,
    lit,
    ltrim,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    rlike,
    rpad,
    rtrim,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

VARIANT_TYPE = "variant"
VARIANT_MAP_TYPE = "map<string,variant>"

_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP = _DATE + r"T\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)"

# The sentinel markers use Unicode noncharacters, which are reserved for internal use.
_OPEN, _CLOSE = "\ufdd0number", "number\ufdd1"
_INEXACT = r"-?(?:[\d.]++[eE]|[\d.]{39})"
_MAY_BE_INEXACT = r"\d(?:[eE]|[\d.]{38})"
_EXACT_TEXT = rf'(?:[^"\d-]++|{_STRING}|(?!{_INEXACT})-?[\d.]++)*+'
_UP_TO_INEXACT = rf"\G({_EXACT_TEXT})((?>{_NUMBER}))(?=\s*+(?:[,\]}}]|\z))"


def object_schema(keys: Iterable[str]) -> str:
    """Return the DDL schema of a struct with one VARIANT field for each given key."""
    return f"struct<{','.join(f'{key}:variant' for key in keys)}>"


def array_schema(keys: Iterable[str]) -> str:
    """Return the DDL schema of an array of `object_schema` structs. Non-objects unpack as NULL."""
    return f"array<{object_schema(keys)}>"


def with_parsed_json(df: DataFrame, text: Column | str, output_col: str) -> DataFrame:
    """Add a parsed column for `unpack`, which is NULL unless the text is exactly one JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    parsed as `[text, checksum]` and accepted only if the checksum is still the second element.
    The single-element `explode` blocks predicate pushdown, which would parse the text again.
    """
    checksum = xxhash64(text)
    wrapped = concat(
        lit("["),
        _mark_inexact_numbers(text),
        lit(","),
        checksum.cast("string"),
        lit("]"),
    )
    validated = when(
        try_variant_get(output_col, "$[1]", "bigint") == checksum, col(output_col)
    )
    parsed_df = df.withColumn(output_col, try_parse_json(wrapped))
    return parsed_df.select(
        *df.columns, explode_outer(array(validated)).alias(output_col)
    )


def unpack(parsed: Column | str, schema: str) -> Column:
    """Cast parsed JSON to `schema`, returning NULL if it is malformed or of another JSON type."""
    return try_variant_get(parsed, "$[0]", schema)


def unpack_value(value: Column | str, schema: str) -> Column:
    """Like `unpack`, but for a value nested in a parsed document."""
    return try_variant_get(value, "$", schema)


def is_null_or_absent(value: Column) -> Column:
    return value.isNull() | is_variant_null(value)


def has_type(value: Column, data_type: DataType) -> Column:
    """Check a value's type without inspecting nested fields or elements. Never returns null."""
    if isinstance(data_type, StructType):
        return unpack_value(value, object_schema([])).isNotNull()
    if isinstance(data_type, ArrayType):
        return unpack_value(value, array_schema([])).isNotNull()
    return read_as(value, data_type).isNotNull()


def read_as(value: Column | str, data_type: DataType) -> Column:
    """Read a value as `data_type`, or NULL if missing, null, of the wrong type or out of range.

    Integers must have no fraction or exponent. Decimals are rounded to their scale. Dates and
    timestamps must be ISO 8601 strings, the latter with a time zone. Structs are read field by
    field, so a non-object value yields a struct of nulls.
    """
    match data_type:
        case StringType():
            text = unpack_value(value, "string")
            return when(
                (schema_of_variant(value) == "STRING") & ~text.startswith(_OPEN), text
            )
        case BooleanType():
            return when(
                schema_of_variant(value) == "BOOLEAN", unpack_value(value, "boolean")
            )
        case IntegralType():
            is_integer = schema_of_variant(value) == "BIGINT"
            return when(is_integer, _cast_number(to_json(value), data_type))
        case DecimalType():
            number_text = _zero_on_underflow(json_text(value))
            return coalesce(
                _cast_number(to_json(value), data_type),
                _cast_number(number_text, data_type),
            )
        case DateType():
            return _text_matching(value, _DATE).try_cast("date")
        case TimestampType():
            return _text_matching(value, _TIMESTAMP).try_cast("timestamp")
        case StructType(names=keys):
            members = {
                key: try_variant_get(value, f"$.{key}", VARIANT_TYPE) for key in keys
            }
            return _read_struct(members, data_type)
        case ArrayType(elementType=StructType(names=keys) as element_type):
            elements = unpack_value(value, array_schema(keys))
            return transform(
                elements, lambda members: _read_struct(members, element_type)
            )
    raise TypeError(f"cannot read JSON as {data_type.simpleString()}")


def unquote_number(value: Column | str) -> Column:
    """Convert a numeric string such as "2.50" to a JSON number, leaving other values unchanged."""
    is_quoted = schema_of_variant(value) == "STRING"
    number = try_parse_json(_mark_inexact_numbers(_text_matching(value, _NUMBER)))
    # Use `if` because Spark evaluates subexpressions shared by `when` branches for every row.
    return call_function("if", is_quoted, coalesce(number, value), value)


def json_text(value: Column | str) -> Column:
    """Serialize to compact JSON, keeping numbers with an exponent or over 38 digits as written."""
    return replace(replace(to_json(value), lit(f'"{_OPEN}')), lit(f'{_CLOSE}"'))


def canonical_json(text: Column) -> Column:
    """Canonicalize JSON so equal values match: sorted keys, no whitespace, normalized numbers."""
    tokens = regexp_extract_all(text, lit(rf'(?s){_STRING}|{_NUMBER}|[^"\d-]+|.'), 0)
    normalized = transform(tokens, _normalize_inexact_number)
    lossless_text = call_function(
        "if", text.rlike(_MAY_BE_INEXACT), array_join(normalized, ""), text
    )
    return coalesce(json_text(try_parse_json(lossless_text)), text)


def _mark_inexact_numbers(text: Column | str) -> Column:
    """Wrap inexact numbers in sentinel markers, skipping string literals and exact numbers."""
    marked = regexp_replace(text, _UP_TO_INEXACT, f'$1"{_OPEN}$2{_CLOSE}"')
    return call_function("if", rlike(text, lit(_MAY_BE_INEXACT)), marked, text)


def _normalize_inexact_number(token: Column) -> Column:
    """Normalize an inexact number and wrap it in sentinel markers.

    Redundant zeros are stripped, and an exponent is used only for very large or very small values.
    """
    pattern = r"(-?)(\d+)\.?(\d*)[eE]?(.*)"
    sign, integer, fraction, exponent = (
        regexp_extract(token, pattern, n) for n in (1, 2, 3, 4)
    )
    zero = lit("0")
    significand = ltrim(concat(integer, fraction), zero)
    digits = rtrim(significand, zero)
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("decimal(30,0)"))
    magnitude = length(significand) - length(fraction) + shift
    decimal_pos = magnitude.try_cast("int")
    unsigned = (
        when(F.abs(magnitude) > 64, concat(lit("0."), digits, lit("e"), magnitude))
        .when(decimal_pos <= 0, concat(lit("0."), repeat(zero, -decimal_pos), digits))
        .when(decimal_pos >= length(digits), rpad(digits, decimal_pos, zero))
        .otherwise(overlay(digits, lit("."), decimal_pos + 1, 0))
    )
    normalized = when(digits == "", zero).otherwise(
        coalesce(concat(sign, unsigned), token)
    )
    marked = concat(lit(f'"{_OPEN}'), normalized, lit(f'{_CLOSE}"'))
    return when(token.rlike(f"^{_INEXACT}"), marked).otherwise(token)


def _read_struct(members: Column | dict[str, Column], schema: StructType) -> Column:
    return struct(
        *(read_as(members[f.name], f.dataType).alias(f.name) for f in schema.fields)
    )


def _cast_number(text: Column, data_type: DataType) -> Column:
    """Cast JSON text to a numeric type, or NULL if non-numeric. Faster than casting the variant."""
    return text.try_cast(data_type.simpleString())


def _zero_on_underflow(number: Column) -> Column:
    """Return 0 if a number underflows a double, as Spark would expand every zero to round it."""
    return call_function("if", number.try_cast("double") == 0, lit("0"), number)


def _text_matching(value: Column | str, pattern: str) -> Column:
    """Return a string value if it fully matches `pattern`, else an unparseable empty string."""
    return regexp_extract(read_as(value, StringType()), rf"\A{pattern}\z", 0)
