"""JSON texts of whole files: do they begin with a complete object, and does more follow?

Only the first object of a file counts, and Spark's JSON functions read just
that. Listing the field paths and value types of an object is the one thing
they cannot do, so a Pandas UDF does it, one Arrow batch at a time.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship these helpers with each task instead of requiring the library to be
# installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRICT = {"allowSingleQuotes": "false"}


def file_text(content: Column) -> Column:
    """A file's bytes as text without a byte order mark; null when they are not UTF-8."""
    return F.regexp_replace(F.try_validate_utf8(content.cast("string")), "^\ufeff", "")


def begins_with_object(text: Column) -> Column:
    """Whether a text begins with one complete JSON object, whatever its fields."""
    return F.from_json(text, "map<string,string>", _STRICT).isNotNull()


def _stands_alone(text: Column) -> Column:
    """Whether nothing but blanks follows the first value of a text.

    The text goes into a list before its own digest, which it cannot hold
    itself. Anything after the first value breaks or lengthens that list.
    """
    digest = F.md5(text)
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')), "array<string>", _STRICT)
    return F.coalesce((F.size(listed) == 2) & (F.get(listed, 1) == digest), F.lit(False))


def file_status(content: Column) -> Column:
    """'unreadable' (null), 'empty', 'invalid', 'extra_content' or 'ok' for a file's bytes.

    A file is invalid when it is not UTF-8 text that begins with one complete
    JSON object, and has extra content when more non-blank text follows it.
    """
    text = file_text(content)
    return (
        F.when(content.isNull(), "unreadable")
        .when(F.length(content) == 0, "empty")
        .when(~begins_with_object(text), "invalid")
        .when(~_stands_alone(text), "extra_content")
        .otherwise("ok")
    )


class _Int(int):
    pass


def _json_type(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, _Int):
        return "integer"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def _is_object(value) -> bool:
    return isinstance(value, _Obj)


def _type_of(value) -> str:
    return "object" if _is_object(value) else _json_type(value)


class _Obj(list):
    pass


def field_types(text: str | None) -> list[tuple[str, str]]:
    """Distinct (path, type) of the JSON object a text begins with (paths like plates[].car.warpedBox[]).

    A text without a complete object at its start has none.
    """
    decoder = json.JSONDecoder(parse_int=lambda s: _Int(int(s)), object_pairs_hook=_Obj)
    try:
        doc, _ = decoder.raw_decode((text or "").lstrip())
    except ValueError:
        return []
    seen: set[tuple[str, str]] = set()
    stack = [(doc, "")] if _is_object(doc) else []
    while stack:
        value, path = stack.pop()
        if path:
            seen.add((path, _type_of(value)))
        if _is_object(value):
            for key, child in value:
                stack.append((child, f"{path}.{key}" if path else key))
        elif isinstance(value, list):
            for child in value:
                stack.append((child, f"{path}[]"))
    return sorted(seen)


@F.pandas_udf(T.ArrayType(T.StructType().add("field_path", T.StringType()).add("json_type", T.StringType())))
def json_field_types(text: pd.Series) -> pd.Series:
    """Pandas UDF: distinct field paths and types per text."""
    return pd.Series([[{"field_path": p, "json_type": t} for p, t in field_types(x)] for x in text])
