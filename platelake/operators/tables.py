"""The six lake tables, built from exploded detections.

Four tables (bodyStyle, color, makeModelYear, country) are per-detection
facts: a pure projection of the detections, so they add no shuffle to the
plan. car and plate are deduplicated on their grouping keys; Spark plans
``dropDuplicates`` as a partial aggregate before the shuffle, so even a key
holding a large share of rows sends at most one row per map task.

Every builder returns the table's lake columns in order plus the
storage-only ``event_date`` partition column; :func:`public_columns` drops it.

Historical consumers read two tables with swapped columns and one with a
different id name; ``legacy=True`` reproduces those layouts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelake.functions import element, first_field
from platelake.schema import EVENT_DATE, LAKE_COLUMNS

CAR_KEY = ["plateText", "color", "bodyStyle", "make", "createDateTime"]
PLATE_KEY = ["plateText", "countryName", "createDateTime"]


def with_surrogate_id(df: DataFrame, name: str, base: Column | int | None = None) -> DataFrame:
    """Prepend a unique, non-null bigint id.

    ``monotonically_increasing_id`` is unique within one job without any
    shuffle or coordination (partition index in the high bits). ``base``
    shifts the range so that ids written by a later job cannot collide with
    ids already in a table.
    """
    ident = F.monotonically_increasing_id()
    if base is not None:
        ident = ident + (base if isinstance(base, Column) else F.lit(base))
    return df.select(ident.cast("bigint").alias(name), *df.columns)


def dedup_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key; nulls equal nulls. Which row survives is unspecified."""
    return df.dropDuplicates(keys)


def public_columns(df: DataFrame, table: str, legacy_id: str | None = None) -> DataFrame:
    """Keep only the table's lake columns, in position order."""
    cols = [c for c, _ in LAKE_COLUMNS[table]]
    if legacy_id:
        cols[0] = legacy_id
    return df.select(*cols)


def _leaves() -> dict[str, Column]:
    """Every value the six tables take from a detection, by internal name."""
    car = F.col("plate.car")
    box = car.getField("warpedBox")
    pbox = F.col("plate.warpedBox")
    conf = F.col("plate.confidences")
    return {
        "bs_name": first_field(car.getField("bodyStyle"), "name"),
        "bs_conf": first_field(car.getField("bodyStyle"), "confidence"),
        "color_name": first_field(car.getField("color"), "name"),
        "color_conf": first_field(car.getField("color"), "confidence"),
        "mmy_model": first_field(car.getField("makeModelYear"), "model"),
        "mmy_make": first_field(car.getField("makeModelYear"), "make"),
        "mmy_year": first_field(car.getField("makeModelYear"), "year"),
        "mmy_conf": first_field(car.getField("makeModelYear"), "confidence"),
        "country_name": first_field("plate.country", "name"),
        "country_state": first_field("plate.country", "state"),
        "country_code": first_field("plate.country", "code"),
        "country_conf": first_field("plate.country", "confidence"),
        "text": F.col("plate.text"),
        "car_box0": element(box, 0), "car_box1": element(box, 1),
        "car_box4": element(box, 4), "car_box5": element(box, 5),
        "plate_box0": element(pbox, 0), "plate_box1": element(pbox, 1),
        "plate_box4": element(pbox, 4), "plate_box5": element(pbox, 5),
        "conf0": element(conf, 0), "conf1": element(conf, 1),
    }


LEAF_NAMES = (
    "bs_name", "bs_conf", "color_name", "color_conf", "mmy_model", "mmy_make", "mmy_year", "mmy_conf",
    "country_name", "country_state", "country_code", "country_conf", "text",
    "car_box0", "car_box1", "car_box4", "car_box5", "plate_box0", "plate_box1", "plate_box4", "plate_box5",
    "conf0", "conf1",
)


def flatten_detections(det: DataFrame) -> DataFrame:
    """Detections reduced to the flat values the six tables use.

    Flat primitive columns cache and scan far better than the nested plate
    struct, so a job building several tables persists this instead.
    """
    leaves = _leaves()
    return det.select("frame_id", "createDateTime", EVENT_DATE, *[leaves[n].alias(n) for n in LEAF_NAMES])


def _leaf(df: DataFrame, name: str) -> Column:
    """A table value from either nested detections or their flattened form."""
    return F.col(name) if name in df.columns else _leaves()[name]


def body_style_rows(det: DataFrame) -> DataFrame:
    return det.select(
        "frame_id",
        _leaf(det, "bs_name").alias("Name"),
        _leaf(det, "bs_conf").alias("Confidence"),
        "createDateTime", EVENT_DATE,
    )


def color_rows(det: DataFrame) -> DataFrame:
    return det.select(
        "frame_id",
        _leaf(det, "color_name").alias("Name"),
        _leaf(det, "color_conf").alias("Confidence"),
        "createDateTime", EVENT_DATE,
    )


def make_model_year_rows(det: DataFrame, legacy: bool = False) -> DataFrame:
    model = _leaf(det, "mmy_model")
    confidence = _leaf(det, "mmy_conf")
    if legacy:
        # Historical layout: model holds the confidence and Confidence the model.
        model, confidence = confidence, model
    return det.select(
        "frame_id",
        model.alias("model"),
        _leaf(det, "mmy_make").alias("make"),
        _leaf(det, "mmy_year").alias("year"),
        confidence.alias("Confidence"),
        "createDateTime", EVENT_DATE,
    )


def country_rows(det: DataFrame) -> DataFrame:
    return det.select(
        "frame_id",
        _leaf(det, "country_name").alias("country"),
        _leaf(det, "country_state").alias("countryState"),
        _leaf(det, "country_code").alias("countryCode"),
        _leaf(det, "country_conf").alias("countryConfidence"),
        "createDateTime", EVENT_DATE,
    )


def car_rows(det: DataFrame, legacy: bool = False) -> DataFrame:
    """Distinct (plateText, color, bodyStyle, make, createDateTime) with one sighting's frame and box."""
    # event_date is a function of createDateTime, so every surviving row
    # carries the right partition value.
    return dedup_by(car_sightings(det, legacy), CAR_KEY)


def car_sightings(det: DataFrame, legacy: bool = False) -> DataFrame:
    """car columns for every detection, before dedup."""
    plate_text = _leaf(det, "text")
    make = _leaf(det, "mmy_make")
    if legacy:
        # Historical layout: plateText holds the make and make the plate text.
        plate_text, make = make, plate_text
    return det.select(
        "frame_id",
        _leaf(det, "color_name").alias("color"),
        _leaf(det, "bs_name").alias("bodyStyle"),
        plate_text.alias("plateText"),
        make.alias("make"),
        _leaf(det, "car_box0").alias("warpedBoxV1"),
        _leaf(det, "car_box1").alias("warpedBoxV2"),
        _leaf(det, "car_box4").alias("warpedBoxV3"),
        _leaf(det, "car_box5").alias("warpedBoxV4"),
        "createDateTime", EVENT_DATE,
    )


def plate_rows(det: DataFrame) -> DataFrame:
    """Distinct (plateText, countryName, createDateTime) with one sighting's frame, box and confidences."""
    return dedup_by(plate_sightings(det), PLATE_KEY)


def plate_sightings(det: DataFrame) -> DataFrame:
    """plate columns for every detection, before dedup."""
    return det.select(
        "frame_id",
        _leaf(det, "country_name").alias("countryName"),
        _leaf(det, "text").alias("plateText"),
        _leaf(det, "plate_box0").alias("warpedBoxV0"),
        _leaf(det, "plate_box1").alias("warpedBoxV1"),
        _leaf(det, "plate_box4").alias("warpedBoxV4"),
        _leaf(det, "plate_box5").alias("warpedBoxV5"),
        _leaf(det, "conf0").alias("globalConfidencev1"),
        _leaf(det, "conf1").alias("globalConfidencev2"),
        "createDateTime", EVENT_DATE,
    )


_ROWS = {
    "bodyStyle": body_style_rows,
    "color": color_rows,
    "makeModelYear": make_model_year_rows,
    "car": car_rows,
    "country": country_rows,
    "plate": plate_rows,
}


def lake_table(det: DataFrame, table: str, legacy: bool = False, id_base: Column | int | None = None) -> DataFrame:
    """A lake table with its id, lake columns and storage-only event_date."""
    builder = _ROWS[table]
    rows = builder(det, legacy=True) if legacy and table in ("makeModelYear", "car") else builder(det)
    id_name = "plateWarpedBox_id" if legacy and table == "plate" else LAKE_COLUMNS[table][0][0]
    return with_surrogate_id(rows, id_name, id_base)


def build_table(det: DataFrame, table: str, legacy: bool = False) -> DataFrame:
    """A lake table with exactly its public columns."""
    legacy_id = "plateWarpedBox_id" if legacy and table == "plate" else None
    return public_columns(lake_table(det, table, legacy), table, legacy_id)
