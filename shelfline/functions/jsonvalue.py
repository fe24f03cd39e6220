"""JSON text columns: parse an object with a schema and tell which values are corrupt."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict JSON: no single quotes, no NaN or Infinity.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parsed_object(text: Column, kind: str, options: dict[str, str] = JSON_OPTIONS) -> tuple[Column, Column]:
    """(the JSON object in ``text`` as type ``kind``, whether the text is one object and nothing else).

    The text is read as the only element of a list: a parser stops after one object, but
    reads a list to its end. A text that may itself have closed that list is read once more
    as a member of an object.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>", options)
    member = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "value map<string,variant>", options)
    alone = F.when(F.regexp_like(text, F.lit(r"\}\s*\]")), member["value"].isNotNull()).otherwise(True)
    closed = F.rtrim(text, F.lit(" \t\r\n")).endswith("}")
    parsed = F.get(listed, 0)
    sound = F.is_valid_utf8(text) & closed & (F.size(listed) == 1) & parsed.isNotNull() & alone
    return parsed, F.coalesce(sound, F.lit(False))


def parse_json_object(value: Column, schema: str, options: dict[str, str] = JSON_OPTIONS) -> tuple[Column, Column]:
    """(parsed struct, corrupt flag) for a binary or string JSON column.

    A value is corrupt when it is null, not valid UTF-8, empty, malformed, followed by
    more text, or not a JSON object. A field of another type than ``schema`` says is null
    and leaves the rest of the object intact; of repeated fields the last counts.
    """
    parsed, sound = parsed_object(value.cast("string"), f"struct<{schema}>", options)
    return parsed, ~sound
