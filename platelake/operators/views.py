"""Prototype views: per-detection projections with the raw, uncast time text.

They predate the production lake and are kept for analysts who still use
them. No ids, no dedup; ``createDate`` is the frame's timestamp exactly as
logged. All are narrow projections of the detections (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platelake.functions import box_corners, first_field, flatten_fields
from platelake.functions.nested import confidence_pair
from platelake.operators.frames import FRAMES_CTE_SQL


def _raw_time():
    return F.col("timestamp").alias("createDate")


def body_style_view(det: DataFrame) -> DataFrame:
    bs = F.col("plate.car.bodyStyle")
    return det.select(
        F.col("frame_id").alias("frameID"),
        first_field(bs, "name").alias("bodyStyleName"),
        first_field(bs, "confidence").alias("bodyStyleConfidence"),
        _raw_time(),
    )


def color_view(det: DataFrame) -> DataFrame:
    c = F.col("plate.car.color")
    return det.select(
        F.col("frame_id").alias("frameID"),
        first_field(c, "name").alias("colorName"),
        first_field(c, "confidence").alias("colorConfidence"),
        _raw_time(),
    )


def make_model_year_view(det: DataFrame) -> DataFrame:
    m = F.col("plate.car.makeModelYear")
    return det.select(
        F.col("frame_id").alias("frameID"),
        first_field(m, "model").alias("model"),
        first_field(m, "confidence").alias("makeModelConfidence"),
        first_field(m, "make").alias("make"),
        first_field(m, "year").alias("year"),
        _raw_time(),
    )


def car_box_view(det: DataFrame) -> DataFrame:
    return det.select(
        F.col("frame_id").alias("frameID"),
        *box_corners("plate.car.warpedBox", ["warpedBoxV1", "warpedBoxV2", "warpedBoxV3", "warpedBoxV4"]),
        _raw_time(),
    )


def car_confidence_view(det: DataFrame) -> DataFrame:
    return flatten_fields(det, {
        "frame_id": "frame_id", "globalConfidence": "plate.car.confidence", "createDate": "timestamp",
    })


def country_view(det: DataFrame) -> DataFrame:
    c = F.col("plate.country")
    return det.select(
        F.col("frame_id").alias("frameID"),
        first_field(c, "name").alias("country"),
        first_field(c, "state").alias("countryState"),
        first_field(c, "code").alias("countryCode"),
        first_field(c, "confidence").alias("countryConfidence"),
        _raw_time(),
    )


def plate_box_view(det: DataFrame) -> DataFrame:
    return det.select(
        F.col("frame_id").alias("frameID"),
        F.col("plate.text").alias("plateText"),
        *box_corners("plate.warpedBox", ["warpedBoxV0", "warpedBoxV1", "warpedBoxV4", "warpedBoxV5"]),
        _raw_time(),
    )


def plate_confidence_view(det: DataFrame) -> DataFrame:
    """Second and third plate confidences (positions 1 and 2), as the prototype read them."""
    return det.select(
        F.col("frame_id"),
        F.col("plate.text").alias("plateText"),
        *confidence_pair("plate.confidences", 1, ("plateConfidenceV1", "plateConfidenceV2")),
        _raw_time(),
    )


VIEWS = {
    "body_style_view": body_style_view,
    "color_view": color_view,
    "make_model_year_view": make_model_year_view,
    "car_box_view": car_box_view,
    "car_confidence_view": car_confidence_view,
    "country_view": country_view,
    "plate_box_view": plate_box_view,
    "plate_confidence_view": plate_confidence_view,
}


# -- reference SQL (DuckDB) ------------------------------------------------------

BODY_STYLE_VIEW_SQL = f"""WITH {FRAMES_CTE_SQL}
SELECT frame_id AS frameID, p.car.bodyStyle[1].name AS bodyStyleName,
       p.car.bodyStyle[1].confidence AS bodyStyleConfidence, "timestamp" AS createDate FROM d"""

COLOR_VIEW_SQL = f"""WITH {FRAMES_CTE_SQL}
SELECT frame_id AS frameID, p.car.color[1].name AS colorName,
       p.car.color[1].confidence AS colorConfidence, "timestamp" AS createDate FROM d"""

MAKE_MODEL_YEAR_VIEW_SQL = f"""WITH {FRAMES_CTE_SQL}
SELECT frame_id AS frameID, p.car.makeModelYear[1].model AS model,
       p.car.makeModelYear[1].confidence AS makeModelConfidence, p.car.makeModelYear[1].make AS make,
       p.car.makeModelYear[1].year AS year, "timestamp" AS createDate FROM d"""

CAR_BOX_VIEW_SQL = f"""WITH {FRAMES_CTE_SQL}
SELECT frame_id AS frameID, p.car.warpedBox[1] AS warpedBoxV1, p.car.warpedBox[2] AS warpedBoxV2,
       p.car.warpedBox[5] AS warpedBoxV3, p.car.warpedBox[6] AS warpedBoxV4, "timestamp" AS createDate FROM d"""

CAR_CONFIDENCE_VIEW_SQL = f"""WITH {FRAMES_CTE_SQL}
SELECT frame_id, p.car.confidence AS globalConfidence, "timestamp" AS createDate FROM d"""

COUNTRY_VIEW_SQL = f"""WITH {FRAMES_CTE_SQL}
SELECT frame_id AS frameID, p.country[1].name AS country, p.country[1].state AS countryState,
       p.country[1].code AS countryCode, p.country[1].confidence AS countryConfidence,
       "timestamp" AS createDate FROM d"""

PLATE_BOX_VIEW_SQL = f"""WITH {FRAMES_CTE_SQL}
SELECT frame_id AS frameID, p.text AS plateText, p.warpedBox[1] AS warpedBoxV0, p.warpedBox[2] AS warpedBoxV1,
       p.warpedBox[5] AS warpedBoxV4, p.warpedBox[6] AS warpedBoxV5, "timestamp" AS createDate FROM d"""

PLATE_CONFIDENCE_VIEW_SQL = f"""WITH {FRAMES_CTE_SQL}
SELECT frame_id, p.text AS plateText, p.confidences[2] AS plateConfidenceV1,
       p.confidences[3] AS plateConfidenceV2, "timestamp" AS createDate FROM d"""
