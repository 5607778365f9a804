"""Declared schemas: the recogniser frame and the six lake tables.

The frame schema is declared rather than inferred so that every read of the
raw logs or the staging Parquet is stable from batch to batch, skips the
inference pass, and lets Parquet prune nested columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

_CANDIDATE = T.StructType([
    T.StructField("confidence", T.DoubleType()),
    T.StructField("name", T.StringType()),
])

_MAKE_MODEL_YEAR = T.StructType([
    T.StructField("confidence", T.DoubleType()),
    T.StructField("make", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("year", T.StringType()),
])

_COUNTRY = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("name", T.StringType()),
    T.StructField("state", T.StringType()),
])

CAR_SCHEMA = T.StructType([
    T.StructField("bodyStyle", T.ArrayType(_CANDIDATE)),
    T.StructField("color", T.ArrayType(_CANDIDATE)),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("makeModelYear", T.ArrayType(_MAKE_MODEL_YEAR)),
    T.StructField("warpedBox", T.ArrayType(T.DoubleType())),
])

PLATE_SCHEMA = T.StructType([
    T.StructField("car", CAR_SCHEMA),
    T.StructField("confidences", T.ArrayType(T.DoubleType())),
    T.StructField("country", T.ArrayType(_COUNTRY)),
    T.StructField("text", T.StringType()),
    T.StructField("warpedBox", T.ArrayType(T.DoubleType())),
])

FRAME_SCHEMA = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("plates", T.ArrayType(PLATE_SCHEMA)),
    T.StructField("timestamp", T.StringType()),
])

# Frames with the fields that recognisers added later.
EVOLVED_FRAME_SCHEMA = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("latency", T.DoubleType()),
    T.StructField("plates", T.ArrayType(T.StructType([*PLATE_SCHEMA.fields, T.StructField("plateType", T.StringType())]))),
    T.StructField("timestamp", T.StringType()),
])

# Storage-only partition column of staging and lake folders.
EVENT_DATE = "event_date"

# The six lake tables in write order, with their columns in position order.
# Column names and types are the lake's public contract; consumers address
# them by these exact names.
LAKE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "bodyStyle": [
        ("bodyStyle_id", "bigint"), ("frame_id", "bigint"), ("Name", "string"),
        ("Confidence", "double"), ("createDateTime", "timestamp"),
    ],
    "color": [
        ("color_id", "bigint"), ("frame_id", "bigint"), ("Name", "string"),
        ("Confidence", "double"), ("createDateTime", "timestamp"),
    ],
    "makeModelYear": [
        ("makeModelYear_id", "bigint"), ("frame_id", "bigint"), ("model", "string"),
        ("make", "string"), ("year", "string"), ("Confidence", "double"),
        ("createDateTime", "timestamp"),
    ],
    "car": [
        ("car_id", "bigint"), ("frame_id", "bigint"), ("color", "string"),
        ("bodyStyle", "string"), ("plateText", "string"), ("make", "string"),
        ("warpedBoxV1", "double"), ("warpedBoxV2", "double"), ("warpedBoxV3", "double"),
        ("warpedBoxV4", "double"), ("createDateTime", "timestamp"),
    ],
    "country": [
        ("country_id", "bigint"), ("frame_id", "bigint"), ("country", "string"),
        ("countryState", "string"), ("countryCode", "string"),
        ("countryConfidence", "double"), ("createDateTime", "timestamp"),
    ],
    "plate": [
        ("plate_id", "bigint"), ("frame_id", "bigint"), ("countryName", "string"),
        ("plateText", "string"), ("warpedBoxV0", "double"), ("warpedBoxV1", "double"),
        ("warpedBoxV4", "double"), ("warpedBoxV5", "double"),
        ("globalConfidencev1", "double"), ("globalConfidencev2", "double"),
        ("createDateTime", "timestamp"),
    ],
}

LAKE_TABLES = tuple(LAKE_COLUMNS)

_TYPES = {
    "bigint": T.LongType, "int": T.IntegerType, "string": T.StringType,
    "double": T.DoubleType, "timestamp": T.TimestampType,
}

# Tables the lookup service may read; car is deliberately not served.
LOOKUP_TABLES = ("bodyStyle", "color", "makeModelYear", "country", "plate")


def lake_schema(table: str, with_event_date: bool = False) -> T.StructType:
    """Declared read schema of a lake table, optionally with its partition column."""
    fields = [T.StructField(name, _TYPES[kind]()) for name, kind in LAKE_COLUMNS[table]]
    if with_event_date:
        fields.append(T.StructField(EVENT_DATE, T.DateType()))
    return T.StructType(fields)


def staging_schema(plate_fields: list[str] | None = None) -> T.StructType:
    """Staging Parquet: the nested frame, narrowed to ``plate_fields`` when given, plus its storage-only event date."""
    return T.StructType(frame_schema_for(plate_fields).fields + [T.StructField(EVENT_DATE, T.DateType())])


def _narrow(struct: T.StructType, paths: list[list[str]]) -> T.StructType:
    fields = []
    for f in struct.fields:
        wanted = [p[1:] for p in paths if p[0] == f.name]
        if not wanted:
            continue
        if any(not rest for rest in wanted):
            fields.append(f)
            continue
        dtype = f.dataType
        if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
            fields.append(T.StructField(f.name, T.ArrayType(_narrow(dtype.elementType, wanted)), f.nullable))
        elif isinstance(dtype, T.StructType):
            fields.append(T.StructField(f.name, _narrow(dtype, wanted), f.nullable))
        else:
            fields.append(f)
    return T.StructType(fields)


def frame_schema_for(plate_fields: list[str] | None = None) -> T.StructType:
    """The frame schema keeping only the given plate sub-fields (dotted, e.g. ``car.bodyStyle``).

    Reading with a narrowed schema makes Parquet read only those nested
    leaves; Spark does not prune nested fields through ``posexplode`` on its
    own. ``None`` keeps everything.
    """
    if plate_fields is None:
        return FRAME_SCHEMA
    paths = [["frame_id"], ["timestamp"]] + [["plates"] + p.split(".") for p in plate_fields]
    if not plate_fields:
        paths.append(["plates", "text"])
    return _narrow(FRAME_SCHEMA, paths)
