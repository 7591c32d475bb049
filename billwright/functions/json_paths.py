"""Set values at JSON paths while preserving key order and number formatting.

Spark's JSON functions preserve neither. This module is serialized to the executors with each task,
so it must not import other modules from this package.
"""

import json
from dataclasses import dataclass
from decimal import Decimal, InvalidOperation
from typing import Any

# Maximum number of nulls one path may pad an array with, so a small patch cannot exhaust memory.
MAX_PADDING = 1_500_000


@dataclass(frozen=True, eq=False)
class Number:
    """A JSON number that preserves its source text and compares by numeric value."""

    text: str

    def __eq__(self, other: object) -> bool:
        try:
            return isinstance(other, Number) and Decimal(self.text) == Decimal(
                other.text
            )
        except InvalidOperation:
            return self.text == other.text


def parse(text: str) -> Any:
    """Parse strict JSON, wrapping numbers in `Number`. Raise `ValueError` on invalid input."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is no JSON")

    return json.loads(
        text, parse_int=Number, parse_float=Number, parse_constant=reject_constant
    )


def spell(value: Any) -> str:
    """Serialize a value as compact JSON, without optional whitespace or escapes."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{spell(key)}:{spell(child)}" for key, child in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(spell, value)) + "]"
    if isinstance(value, Number):
        return value.text
    if isinstance(value, Decimal):
        return str(value)
    return replace_lone_surrogates(json.dumps(value, ensure_ascii=False))


def replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, which UTF-8 cannot encode, with question marks."""
    return text.encode(errors="replace").decode()


def is_path_reachable(value: Any, path: list[str]) -> bool:
    """Return False if the path traverses a null or scalar, or uses a non-numeric array index."""
    for segment in path:
        if isinstance(value, list) and segment.isascii() and segment.isdigit():
            if Decimal(segment) >= len(value):
                return True
            value = value[int(Decimal(segment))]
        elif not isinstance(value, dict):
            return False
        elif segment not in value:
            return True
        else:
            value = value[segment]
    return True


def with_value_at_path(parent: Any, path: list[str], value: Any) -> Any:
    """Return a copy with `value` set at a reachable path, creating missing parents as objects."""
    if not path:
        return value
    if not isinstance(parent, list):
        members = parent or {}
        return members | {
            path[0]: with_value_at_path(members.get(path[0]), path[1:], value)
        }
    index = int(path[0])
    if index - len(parent) > MAX_PADDING:
        raise ValueError("the array would be too long")
    elements = parent + [None] * (index + 1 - len(parent))
    elements[index] = with_value_at_path(elements[index], path[1:], value)
    return elements
