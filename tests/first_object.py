"""Plain Python reading of a log file, to compare the Spark reports with."""

from __future__ import annotations

import json


def split_first_object(content: bytes | None) -> tuple[str | None, str | None]:
    """(status, first_object_text) for one file's bytes.

    status is 'unreadable' (null content), 'empty' (zero bytes), 'invalid'
    (not UTF-8 text starting with one complete JSON object), 'extra_content'
    (more non-blank text follows the first object) or 'ok'.
    """
    if content is None:
        return "unreadable", None
    if len(content) == 0:
        return "empty", None
    try:
        text = bytes(content).decode("utf-8-sig")
    except UnicodeDecodeError:
        return "invalid", None
    start = len(text) - len(text.lstrip())
    try:
        obj, end = json.JSONDecoder().raw_decode(text, start)
    except ValueError:
        return "invalid", None
    if not isinstance(obj, dict):
        return "invalid", None
    first = text[start:end]
    if text[end:].strip():
        return "extra_content", first
    return "ok", first
