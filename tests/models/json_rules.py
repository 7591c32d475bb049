"""Reference JSON parsing and casting rules, independent of Spark and the library's schemas."""

import json
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

MALFORMED = object()
NUMBER = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", re.ASCII)
DATE = re.compile(r"\d{4}-\d\d-\d\d", re.ASCII)
TIMESTAMP = re.compile(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)", re.ASCII
)


class Number(Decimal):
    """A JSON number with a fraction or an exponent that retains its source `text`."""

    def __init__(self, text):
        self.text = text


def parse(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_float=Number, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return MALFORMED


def cents(amount):
    return Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)


def cast_value(value, data_type):
    """Cast to `data_type`, or return None. An integer `data_type` is a decimal precision."""
    if isinstance(data_type, int):
        if (
            type(value) not in (int, Decimal, Number)
            or not -(10**data_type) < value < 10**data_type
        ):
            return None
        return cents(value) if abs(cents(value)) < 10 ** (data_type - 2) else None
    if data_type in ("int", "bigint"):
        limit = 2**31 if data_type == "int" else 2**63
        return value if type(value) is int and -limit <= value < limit else None
    if data_type in ("date", "timestamp"):
        pattern, target_type = (
            (DATE, date) if data_type == "date" else (TIMESTAMP, datetime)
        )
        if type(value) is not str or not pattern.fullmatch(value):
            return None
        try:
            return target_type.fromisoformat(value)
        except ValueError:
            return None
    expected_type = {"string": str, "boolean": bool, "object": dict, "array": list}[
        data_type
    ]
    return value if type(value) is expected_type else None


def typed_fields(value, schema):
    """Cast the fields declared in `schema`. All are None if `value` is not an object."""
    fields = value if isinstance(value, dict) else {}
    return {
        name: cast_value(fields.get(name), data_type)
        for name, data_type in schema.items()
    }


def compact(value):
    """Serialize to the stored JSON form. Numbers with an exponent or over 38 digits stay as is."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(k)}:{compact(value[k])}" for k in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    if isinstance(value, Number):
        is_plain = re.fullmatch(r"-?[\d.]{1,38}", value.text)
        return value.text.rstrip("0").rstrip(".") if is_plain else value.text
    return json.dumps(value, ensure_ascii=False)


def comparable(value):
    """Return a key for JSON equality. Python compares numbers exactly, but treats True as 1."""
    if isinstance(value, dict):
        return {key: comparable(member) for key, member in value.items()}
    if isinstance(value, list):
        return list(map(comparable, value))
    return isinstance(value, bool), value
