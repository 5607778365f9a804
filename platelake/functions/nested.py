"""Access to the recogniser's nested candidate lists.

Every candidate list (colours, body styles, makes, countries) holds
alternative readings. The lake always takes element 0 - the first by
position, which is not necessarily the most confident. ``F.get`` returns
null for a null list, an empty list or a short list, where plain indexing
raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def element(array: Column | str, index: int) -> Column:
    """Element ``index`` (0-based) of an array, null when absent."""
    return F.get(_col(array), index)


def first_candidate(array: Column | str) -> Column:
    """Element 0 of a candidate list (a struct), null when the list is null or empty."""
    return element(array, 0)


def first_field(array: Column | str, field: str) -> Column:
    """Field ``field`` of element 0 of a candidate list."""
    return first_candidate(array).getField(field)


def box_corners(array: Column | str, names: list[str], positions=(0, 1, 4, 5)) -> list[Column]:
    """Box values at the given positions (two opposite corners by default), aliased."""
    return [element(array, i).alias(n) for i, n in zip(positions, names)]


def list_size(array: Column | str) -> Column:
    """Number of elements, null when the list itself is null."""
    a = _col(array)
    return F.when(a.isNotNull(), F.size(a))


def confidence_pair(array: Column | str, start: int = 0, names: tuple[str, str] | None = None) -> list[Column]:
    """Two adjacent confidences from position ``start`` (0 for the lake, 1 for the prototype view)."""
    cols = [element(array, start), element(array, start + 1)]
    return [c.alias(n) for c, n in zip(cols, names)] if names else cols


def flatten_fields(df, mapping: dict[str, Column | str]):
    """Select nested paths (or expressions) under new flat names, in mapping order."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])
