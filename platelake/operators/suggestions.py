"""Plate texts to suggest when a lookup names one that nobody has read.

A text with at most ``k`` differences, cut into ``k + 1`` pieces, keeps one
piece whole, and that piece has moved by ``k`` characters at most. So each
known text is filed under its pieces and each asked text looks for them near
their places. Only texts that share a piece are compared. Known texts are
copied once for each piece; the asked ones, of which there are far fewer, carry
the places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platelake.operators.frames import explode_detections
from platelake.operators.lookup import request_body
from platelake.session import written


def asked_plates(requests: DataFrame) -> DataFrame:
    """Distinct plate texts (``asked``) that requests for the plate table filter by, whatever else they hold."""
    body = request_body(F.col("body"))
    table, filters = (F.try_variant_get(body, f"$.{name}", "variant") for name in ("table_name", "filters"))
    is_text = lambda value: F.schema_of_variant(value) == "STRING"
    text = lambda value: F.try_variant_get(value, "$", "string")
    named = F.filter(
        F.map_entries(F.try_variant_get(filters, "$", "map<string,variant>")),
        lambda entry: (F.lower(entry["key"]) == "platetext") & is_text(entry["value"]),
    )
    return requests.where(is_text(table) & (text(table) == "plate")).select(
        F.explode(F.transform(named, lambda entry: text(entry["value"]))).alias("asked")
    ).where(F.length("asked") > 0).distinct()


def _cut(size: Column, place: Column, pieces: int) -> tuple[Column, Column]:
    """Where a piece of a text of ``size`` characters begins, counted from 0, and its length."""
    start, end = (F.floor(at * size / F.lit(pieces)).cast("int") for at in (place, place + 1))
    return start, end - start


def nearest_texts(asked: DataFrame, known: DataFrame, largest_distance: int = 2) -> DataFrame:
    """All texts of ``known`` (``text``) at the smallest distance from each text of ``asked``.

    The distance is the number of characters to insert, delete or replace.
    Texts without any neighbour up to ``largest_distance`` have no row. Texts
    of both sides have to be distinct and not null.
    """
    places = F.explode(F.sequence(F.lit(0), F.lit(largest_distance)))
    start, length = _cut(F.col("size"), F.col("place"), largest_distance + 1)
    filed = known.select("text", F.length("text").alias("size")).select("*", places.alias("place")).withColumn(
        "piece", F.substring("text", start + 1, length)
    )
    spread = F.lit(largest_distance)
    sizes = F.sequence(F.greatest(F.length("asked") - spread, F.lit(0)), F.length("asked") + spread)
    sought = asked.select("asked", F.explode(sizes).alias("size")).select("*", places.alias("place")).select(
        "*", F.explode(F.sequence(-spread, spread)).alias("moved")
    ).withColumn("at", start + F.col("moved")).where(
        (F.col("at") >= 0) & (F.col("at") + length <= F.length("asked"))
    ).select("asked", "size", "place", F.substring("asked", F.col("at") + 1, length).alias("piece")).distinct()
    distance = F.levenshtein("asked", "text", largest_distance)
    near = sought.join(filed, ["size", "place", "piece"]).select("asked", "text", distance.alias("distance")).where(
        "distance >= 0"
    ).distinct()
    return near.withColumn("least", F.min("distance").over(Window.partitionBy("asked"))).where("distance = least").drop("least")


def suggest_plates(requests: DataFrame, frames: DataFrame, largest_distance: int = 2) -> DataFrame:
    """The known plate texts closest to each asked one that is not known itself.

    Case and blanks count. Returns ``asked``, ``suggestion``, ``distance`` and
    ``detections`` of the suggested text; an asked text without a suggestion
    has one row with nulls.
    """
    texts = explode_detections(frames).select(F.col("plate.text").alias("text")).where(F.length("text") > 0)
    known = written(texts.groupBy("text").agg(F.count("*").alias("detections")), "known-plates")
    unknown = written(asked_plates(requests).join(known, F.col("asked") == F.col("text"), "left_anti"), "unknown-plates")
    found = nearest_texts(unknown, known, largest_distance).join(known, "text")
    return unknown.join(found, "asked", "left").select("asked", F.col("text").alias("suggestion"), "distance", "detections")
