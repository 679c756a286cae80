"""JSON text that keeps numbers as they were written, for messages rendered row by row."""

from __future__ import annotations

import json


class JsonText(str):
    """Text that is JSON already, such as a number as it was written."""


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _unique_keys(pairs: list) -> dict:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("repeated key")
    return found


def canonical_json(text: str | None) -> JsonText:
    """The JSON value that ``text`` holds with sorted keys, or ``text`` as a JSON string.

    The latter is for text that is not strict JSON: repeated keys, ``NaN``, ``Infinity`` and
    nesting too deep to read are not.
    """
    try:
        value = text and json.loads(
            text,
            object_pairs_hook=_unique_keys,
            parse_int=JsonText,
            parse_float=JsonText,
            parse_constant=_reject_constant,
        )
        return JsonText(sorted_json(value))
    except (ValueError, RecursionError):
        return JsonText(json.dumps(text))


def sorted_json(value) -> str:
    """Compact ASCII JSON with the keys of every object in code point order."""
    if isinstance(value, JsonText):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{sorted_json(value[k])}" for k in sorted(value)) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(sorted_json, value)) + "]"
    return json.dumps(value)
