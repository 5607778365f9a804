"""Runnable jobs over a folder of source tables.

Each job takes a SparkSession and the folder holding the source Parquet
tables (``frames``, ``log_files``, ``lookup_requests``, ``lake_columns``) and
returns a DataFrame. Jobs that must write (the lake, registration, CSV
export) write under a fresh folder beneath the session's shared
``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelake.operators import clocks
from platelake.operators import frames as fr
from platelake.operators import hygiene as hy
from platelake.operators import rawzone as rz
from platelake.operators import lookup as lu
from platelake.operators import quality as q
from platelake.operators import suggestions as su
from platelake.operators import tables as tb
from platelake.operators import traffic as tr
from platelake.operators import travel
from platelake.operators import vehicles as ve
from platelake.operators import views as vw
from platelake.plans import lake_jobs
from platelake.schema import LAKE_TABLES, frame_schema_for
from platelake.session import fresh_folder, written
from platelake.sources import lake as lk
from platelake.sources import versions


def read_frames(spark: SparkSession, source: str, plate_fields: list[str] | None = None) -> DataFrame:
    """Staged frames with the declared nested schema, narrowed to ``plate_fields`` when given."""
    return spark.read.schema(frame_schema_for(plate_fields)).parquet(f"{source.rstrip('/')}/frames.parquet")


def read_source(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def _det(spark, source, *plate_fields):
    return fr.explode_detections(read_frames(spark, source, list(plate_fields) or None))


# Plate sub-fields each job reads; narrowing the read schema keeps Parquet
# from decoding the whole nested plates struct for a job that needs one leaf.
CAR_FIELDS = ["text", "car.color", "car.bodyStyle", "car.makeModelYear", "car.warpedBox"]
PLATE_FIELDS = ["text", "country", "warpedBox", "confidences"]
SIGHTING_FIELDS = ["text", "country", "confidences", "car.color", "car.bodyStyle", "car.makeModelYear",
                   "car.confidence"]


# -- frames and detections ---------------------------------------------------

def frame_event_times(spark: SparkSession, source: str) -> DataFrame:
    return fr.frame_event_times(read_frames(spark, source))


def detections(spark: SparkSession, source: str) -> DataFrame:
    return fr.detections(read_frames(spark, source, ["text"]))


def vehicle_sightings(spark: SparkSession, source: str) -> DataFrame:
    return fr.vehicle_sightings(read_frames(spark, source, SIGHTING_FIELDS))


# -- lake tables ---------------------------------------------------------------

def body_style_table(spark: SparkSession, source: str) -> DataFrame:
    return tb.build_table(_det(spark, source, "car.bodyStyle"), "bodyStyle")


def color_table(spark: SparkSession, source: str) -> DataFrame:
    return tb.build_table(_det(spark, source, "car.color"), "color")


def make_model_year_table(spark: SparkSession, source: str) -> DataFrame:
    return tb.build_table(_det(spark, source, "car.makeModelYear"), "makeModelYear")


def country_table(spark: SparkSession, source: str) -> DataFrame:
    return tb.build_table(_det(spark, source, "country"), "country")


def car_table(spark: SparkSession, source: str) -> DataFrame:
    return tb.build_table(_det(spark, source, *CAR_FIELDS), "car")


def plate_table(spark: SparkSession, source: str) -> DataFrame:
    return tb.build_table(_det(spark, source, *PLATE_FIELDS), "plate")


def make_model_year_legacy(spark: SparkSession, source: str) -> DataFrame:
    return tb.build_table(_det(spark, source, "car.makeModelYear"), "makeModelYear", legacy=True)


def car_table_legacy(spark: SparkSession, source: str) -> DataFrame:
    return tb.build_table(_det(spark, source, *CAR_FIELDS), "car", legacy=True)


def plate_table_legacy(spark: SparkSession, source: str) -> DataFrame:
    return tb.build_table(_det(spark, source, *PLATE_FIELDS), "plate", legacy=True)


# -- prototype views -----------------------------------------------------------

def body_style_view(spark: SparkSession, source: str) -> DataFrame:
    return vw.body_style_view(_det(spark, source, "car.bodyStyle"))


def color_view(spark: SparkSession, source: str) -> DataFrame:
    return vw.color_view(_det(spark, source, "car.color"))


def make_model_year_view(spark: SparkSession, source: str) -> DataFrame:
    return vw.make_model_year_view(_det(spark, source, "car.makeModelYear"))


def car_box_view(spark: SparkSession, source: str) -> DataFrame:
    return vw.car_box_view(_det(spark, source, "car.warpedBox"))


def car_confidence_view(spark: SparkSession, source: str) -> DataFrame:
    return vw.car_confidence_view(_det(spark, source, "car.confidence"))


def country_view(spark: SparkSession, source: str) -> DataFrame:
    return vw.country_view(_det(spark, source, "country"))


def plate_box_view(spark: SparkSession, source: str) -> DataFrame:
    return vw.plate_box_view(_det(spark, source, "text", "warpedBox"))


def plate_confidence_view(spark: SparkSession, source: str) -> DataFrame:
    return vw.plate_confidence_view(_det(spark, source, "text", "confidences"))


# -- dashboards ----------------------------------------------------------------

def daily_traffic(spark: SparkSession, source: str) -> DataFrame:
    return tr.daily_traffic(read_frames(spark, source, ["text"]))


def hourly_traffic(spark: SparkSession, source: str) -> DataFrame:
    return tr.hourly_traffic(spark, read_frames(spark, source, []))


def plate_sighting_history(spark: SparkSession, source: str) -> DataFrame:
    return tr.plate_sighting_history(tb.plate_rows(_det(spark, source, *PLATE_FIELDS)))


def top_plates(spark: SparkSession, source: str) -> DataFrame:
    return tr.top_plates(read_frames(spark, source, ["text"]))


def vehicle_mix_by_day(spark: SparkSession, source: str) -> DataFrame:
    return tr.vehicle_mix_by_day(tb.car_rows(_det(spark, source, *CAR_FIELDS)))


def country_mix_by_day(spark: SparkSession, source: str) -> DataFrame:
    return tr.country_mix_by_day(read_frames(spark, source, ["country"]))


def plates_with_conflicting_makes(spark: SparkSession, source: str) -> DataFrame:
    return tr.plates_with_conflicting_makes(read_frames(spark, source, ["text", "car.makeModelYear"]))


def make_model_counts(spark: SparkSession, source: str) -> DataFrame:
    return tr.make_model_counts(read_frames(spark, source, ["text", "car.makeModelYear"]))


def distinct_plates_approx(spark: SparkSession, source: str) -> DataFrame:
    return tr.distinct_plates_approx(read_frames(spark, source, ["text"]))


def confidence_percentiles_approx(spark: SparkSession, source: str) -> DataFrame:
    return tr.confidence_percentiles_approx(read_frames(spark, source, ["country", "confidences"]))


def heavy_hitter_plates_approx(spark: SparkSession, source: str) -> DataFrame:
    return tr.heavy_hitter_plates(read_frames(spark, source, ["text"]))


def populate_dashboard(spark: SparkSession, source: str) -> DataFrame:
    """Replace the dashboard's table as a whole and return it as its readers see it."""
    root = fresh_folder(spark, "dashboard")
    with versions.new_version(spark, root) as folder:
        tr.dashboard(read_frames(spark, source, SIGHTING_FIELDS)).write.parquet(folder)
    return spark.read.parquet(versions.current(spark, root))


# -- vehicles --------------------------------------------------------------------

def vehicle_registry(spark: SparkSession, source: str) -> DataFrame:
    """Write the register of vehicles and return it."""
    return written(ve.vehicle_registry(read_frames(spark, source, SIGHTING_FIELDS)), "vehicle-registry")


def resolve_plate_misreads(spark: SparkSession, source: str) -> DataFrame:
    return ve.resolve_plate_misreads(read_frames(spark, source, ["text"]))


def confidence_reliability(spark: SparkSession, source: str) -> DataFrame:
    return ve.confidence_reliability(read_frames(spark, source))


def camera_travel_times(spark: SparkSession, source: str) -> DataFrame:
    return travel.camera_travel_times(read_source(spark, source, "log_files"))


def suggest_plates(spark: SparkSession, source: str) -> DataFrame:
    return su.suggest_plates(read_source(spark, source, "lookup_requests"), read_frames(spark, source, ["text"]))


# -- the lake and its checks ---------------------------------------------------

TABLE_FIELDS = {
    "bodyStyle": ["car.bodyStyle"], "color": ["car.color"], "makeModelYear": ["car.makeModelYear"],
    "car": CAR_FIELDS, "country": ["country"], "plate": PLATE_FIELDS,
}


def _in_memory_lake(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """The six tables as build_lake makes them, each reading only its own fields."""
    return {t: tb.lake_table(_det(spark, source, *TABLE_FIELDS[t]), t) for t in LAKE_TABLES}


def build_lake(spark: SparkSession, source: str) -> DataFrame:
    """Stage nothing: frames are already staged; build the six tables from them and publish them together."""
    return lake_jobs.publish_lake(spark, read_frames(spark, source), fresh_folder(spark, "lake"))


def built_lake(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Build the lake into a fresh folder and return the six tables read back."""
    root = fresh_folder(spark, "lake")
    lake_jobs.build_lake(spark, read_frames(spark, source), root)
    return lk.read_lake(spark, root)


def schema_report(spark: SparkSession, source: str) -> DataFrame:
    return q.schema_report(spark, built_lake(spark, source), read_source(spark, source, "lake_columns"))


def row_count_report(spark: SparkSession, source: str) -> DataFrame:
    return q.row_count_report(built_lake(spark, source))


def validate_lake(spark: SparkSession, source: str) -> DataFrame:
    return q.validate_lake(spark, built_lake(spark, source), read_source(spark, source, "lake_columns"))


def _car_and_body_style(spark: SparkSession, source: str):
    det = _det(spark, source, *CAR_FIELDS)
    return tb.car_rows(det), tb.body_style_rows(det)


def integrity_report(spark: SparkSession, source: str) -> DataFrame:
    car, body_style = _car_and_body_style(spark, source)
    return q.integrity_report(car, body_style)


def integrity_report_null_safe(spark: SparkSession, source: str) -> DataFrame:
    car, body_style = _car_and_body_style(spark, source)
    return q.integrity_report(car, body_style, null_safe=True)


def orphan_cars(spark: SparkSession, source: str) -> DataFrame:
    car, body_style = _car_and_body_style(spark, source)
    return q.orphan_cars(car, body_style)


def daily_quality_report(spark: SparkSession, source: str) -> DataFrame:
    det = _det(spark, source, *CAR_FIELDS, "country", "warpedBox", "confidences")
    return q.daily_quality_report({
        "bodyStyle": tb.body_style_rows(det), "car": tb.car_rows(det), "plate": tb.plate_rows(det),
    })


def register_tables(spark: SparkSession, source: str) -> DataFrame:
    root = fresh_folder(spark, "lake")
    lake_jobs.build_lake(spark, read_frames(spark, source), root)
    return lk.register_tables(spark, root, "platelake", location=f"{root}/_catalog")



# -- lookups -------------------------------------------------------------------

def lookup(spark: SparkSession, source: str, table_name="color", filters=None, limit=100) -> DataFrame:
    """One lookup on the lake built from frames; by default red vehicles, 100 rows."""
    filters = {"Name": "red"} if filters is None else filters
    lake = {t: tb.public_columns(df, t) for t, df in _in_memory_lake(spark, source).items()}
    return lu.lookup(lake, table_name, filters, limit)


def lookup_plates_by_country(spark: SparkSession, source: str, country: str = "France") -> DataFrame:
    """Plate rows seen with ``country``, at most 100.

    The filter is applied to the deduplicated rows before ids are assigned,
    so it runs below the dedup aggregate (ids are generated, which would
    otherwise keep the filter above it).
    """
    _, terms, n = lu.validate_request("plate", {"countryName": country}, 100)
    rows = lu.filter_equals(tb.plate_rows(_det(spark, source, *PLATE_FIELDS)), terms)
    plate = tb.public_columns(tb.with_surrogate_id(rows, "plate_id"), "plate")
    return lu.limit_rows(plate, n)


def serve_lookup_requests(spark: SparkSession, source: str) -> DataFrame:
    """Replay the request log; rejected requests are also written, with their reasons."""
    columns = lu.lake_columns_map(read_source(spark, source, "lake_columns"))
    lake = {t: tb.public_columns(df, t) for t, df in _in_memory_lake(spark, source).items()}
    out = fresh_folder(spark, "requests")
    lu.classify_requests(read_source(spark, source, "lookup_requests"), columns).write.parquet(f"{out}/classified")
    classified = spark.read.parquet(f"{out}/classified")
    classified.where(F.col("reason").isNotNull()).select("request_id", "client_id", "received_at", "body", "reason").write.parquet(
        f"{out}/rejected"
    )
    return lu.answer_requests(classified, lake, columns)


def lookup_usage_daily(spark: SparkSession, source: str) -> DataFrame:
    columns = lu.lake_columns_map(read_source(spark, source, "lake_columns"))
    return lu.usage_daily(read_source(spark, source, "lookup_requests"), columns)


def export_lookup_csv(spark: SparkSession, source: str, country: str = "France") -> DataFrame:
    out = fresh_folder(spark, "export")
    result = lookup_plates_by_country(spark, source, country)
    lk.export_csv(result, out)
    return lk.read_csv_text(spark, out, result.columns)


# -- frame hygiene and retention -----------------------------------------------

def quarantine_bad_frames(spark: SparkSession, source: str) -> DataFrame:
    """Write quarantined frames (with reasons) and clean frames; return the quarantine summary."""
    checks = written(hy.frame_checks(read_frames(spark, source)), "checked-frames")
    out = fresh_folder(spark, "frame-checks")
    hy.quarantine_frames(checks).write.mode("overwrite").parquet(f"{out}/quarantine")
    lake_jobs.stage_frames(hy.clean_frames(checks), f"{out}/clean")
    return hy.quarantine_summary(spark.read.parquet(f"{out}/quarantine"))


def frame_id_collisions(spark: SparkSession, source: str) -> DataFrame:
    return hy.frame_id_collisions(read_frames(spark, source))


def retention_tiers(spark: SparkSession, source: str) -> DataFrame:
    """Write frames partitioned by tier (nothing deleted) and count them per tier and day."""
    out = fresh_folder(spark, "retention")
    lk.write_table(hy.retention_tiers(read_frames(spark, source)), out, partition_by="tier")
    tiers = spark.read.schema("event_date date, tier string").parquet(out)
    return tiers.groupBy("tier", "event_date").agg(F.count(F.lit(1)).alias("frames"))


# -- raw zone reports (log_files has the raw-zone shape) -------------------------

def corrupt_log_files(spark: SparkSession, source: str) -> DataFrame:
    out = fresh_folder(spark, "corrupt-files")
    rz.corrupt_log_files(read_source(spark, source, "log_files")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def duplicate_log_files(spark: SparkSession, source: str) -> DataFrame:
    out = fresh_folder(spark, "file-digests")
    rz.file_digests(read_source(spark, source, "log_files")).write.parquet(out)
    return rz.duplicate_log_files(spark.read.parquet(out))


def basename_collisions(spark: SparkSession, source: str) -> DataFrame:
    return rz.basename_collisions(read_source(spark, source, "log_files"))


def schema_drift_report(spark: SparkSession, source: str) -> DataFrame:
    return rz.schema_drift_report(read_source(spark, source, "log_files"))


def raw_arrivals_daily(spark: SparkSession, source: str) -> DataFrame:
    return rz.raw_arrivals_daily(read_source(spark, source, "log_files"))


def plate_reading_quality(spark: SparkSession, source: str) -> DataFrame:
    return rz.plate_reading_quality(read_source(spark, source, "log_files"))


def late_arrival_lag(spark: SparkSession, source: str) -> DataFrame:
    return rz.late_arrival_lag(read_source(spark, source, "log_files"))


def vehicle_dwell_sessions(spark: SparkSession, source: str) -> DataFrame:
    return rz.vehicle_dwell_sessions(read_source(spark, source, "log_files"))


def camera_frame_rate_gaps(spark: SparkSession, source: str) -> DataFrame:
    return rz.camera_frame_rate_gaps(read_source(spark, source, "log_files"))


def repair_event_times(spark: SparkSession, source: str) -> DataFrame:
    """Stage the frames of all log files under believable times and return each file's time."""
    staging = fresh_folder(spark, "repaired-staging")
    lk.write_table(clocks.with_believable_times(read_source(spark, source, "log_files")), staging)
    return spark.read.parquet(staging).select("path", F.col("createDateTime").alias("event_time"), "source")
