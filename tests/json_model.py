"""Pure Python reference implementation of the JSON semantics, written for clarity and independent of the library."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

ABSENT = type("Absent", (), {"__repr__": lambda _: "ABSENT"})()

_ESCAPES = {
    '"': '\\"',
    "\\": "\\\\",
    "\b": "\\b",
    "\f": "\\f",
    "\n": "\\n",
    "\r": "\\r",
    "\t": "\\t",
}


@dataclass(frozen=True)
class Number:
    spelling: str


def load(text):
    """Parse JSON, preserving the original number literals. Return ABSENT for invalid input."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text, parse_int=Number, parse_float=Number, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return ABSENT


def type_name(value):
    names = {
        dict: "object",
        list: "array",
        str: "string",
        Number: "number",
        bool: "boolean",
    }
    return "null" if value is None else names.get(type(value))


def canonical(value):
    if value is ABSENT:
        return None
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{canonical(k)}:{canonical(value[k])}" for k in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if isinstance(value, str):
        return (
            '"'
            + "".join(
                _ESCAPES.get(c, c if c >= " " else f"\\u{ord(c):04X}") for c in value
            )
            + '"'
        )
    if isinstance(value, Number):
        decimal_value = Decimal(value.spelling)
        return (
            re.sub(r"\.0*$|(\.\d*?)0*$", r"\1", f"{decimal_value:f}")
            if decimal_value
            else "0"
        )
    return json.dumps(value)


def text(value):
    if value is None or value is ABSENT:
        return None
    return value if isinstance(value, str) else canonical(value)


def get(value, *path):
    """Return the value at a path of object keys (strings) and array indexes (integers), or ABSENT."""
    for segment in path:
        if isinstance(segment, str) and isinstance(value, dict):
            value = value.get(segment, ABSENT)
        elif (
            isinstance(segment, int)
            and isinstance(value, list)
            and 0 <= segment < len(value)
        ):
            value = value[segment]
        else:
            return ABSENT
    return value


def list_or_empty(value):
    return value if isinstance(value, list) else []


def walk(value, path=()):
    yield path, value
    for segment, child in (
        value.items() if isinstance(value, dict) else enumerate(list_or_empty(value))
    ):
        yield from walk(child, (*path, segment))


def has_key(value, key):
    return key in value if isinstance(value, dict | list) else value == key


def contains(outer, inner, is_top_level=True):
    if isinstance(inner, dict):
        return isinstance(outer, dict) and all(
            key in outer and contains(outer[key], inner[key], False) for key in inner
        )
    if isinstance(inner, list):
        return isinstance(outer, list) and all(
            any(contains(o, i, False) for o in outer) for i in inner
        )
    if isinstance(outer, list):
        return is_top_level and contains(outer, [inner])
    return not isinstance(outer, dict) and canonical(outer) == canonical(inner)


def is_valid_filter(kind, operand):
    operand_types = {
        "has_key": str,
        "has_any": list,
        "has_all": list,
        "contains": object,
        "contained_by": object,
    }
    return (
        operand is not ABSENT
        and kind in operand_types
        and isinstance(operand, operand_types[kind])
    )


def matches_filter(value, kind, operand):
    if kind == "has_key":
        return has_key(value, operand)
    if kind in ("has_any", "has_all"):
        found = [has_key(value, key) for key in operand if isinstance(key, str)]
        return any(found) if kind == "has_any" else all(found)
    return contains(value, operand) if kind == "contains" else contains(operand, value)


def spelling(value):
    """Return the literal text of a JSON number or numeric string, or None for other values."""
    if isinstance(value, str) and re.fullmatch(r"[-+.0-9eE ]+", value):
        value = load(value)
    return value.spelling if isinstance(value, Number) else None


def to_double(value):
    return None if spelling(value) is None else float(spelling(value))


def to_bigint(value, bits=64):
    digits = spelling(value)
    return (
        _int_if_in_range(int(digits), bits)
        if digits and digits.lstrip("-").isdigit()
        else None
    )


def to_int(value):
    return to_bigint(value, 32)


def to_pay(value):
    return (
        None
        if spelling(value) is None
        else _int_if_in_range(int(Decimal(spelling(value))), 32)
    )


def to_date(value):
    if isinstance(value, str) and re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        try:
            return date.fromisoformat(value)
        except ValueError:
            return None
    return None


def to_timestamp(value):
    seconds = to_bigint(value)
    if seconds is None or not 0 <= seconds <= 253402300799:
        return None
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def to_list(value):
    return value if isinstance(value, list) else None


def to_json(value):
    return None if value is None else canonical(value)


def to_gender(value):
    code = text(value) and text(value).rstrip(" ")
    return code if code is not None and len(code) <= 1 else None


def split_location(location):
    """Split a location into (city, state). The state is None if there is no state suffix."""
    has_state = location is not None and re.fullmatch(", [A-Z][A-Z]", location[-4:])
    return (location[:-4], location[-2:]) if has_state else (location, None)


def _int_if_in_range(number, bits):
    return number if -(2 ** (bits - 1)) <= number < 2 ** (bits - 1) else None
