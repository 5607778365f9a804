"""Column expressions shared by the operators (all built-in, JVM-side)."""

from platelake.functions.nested import (
    box_corners, confidence_pair, element, first_candidate, first_field, flatten_fields, list_size,
)
from platelake.functions.times import parse_event_time, utc_date, utc_hour, utc_text

__all__ = [
    "box_corners", "confidence_pair", "element", "first_candidate", "first_field", "flatten_fields", "list_size",
    "parse_event_time", "utc_date", "utc_hour", "utc_text",
]
