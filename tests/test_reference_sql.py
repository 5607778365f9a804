"""Each job against its DuckDB reference SQL over the sf0.01 tables."""

import pytest

from platelake.operators import frames, hygiene, quality, rawzone, traffic, vehicles, views
from platelake.plans import jobs
from tests.sqlcheck import compare

CASES = [
    (jobs.frame_event_times, frames.FRAME_EVENT_TIMES_SQL),
    (jobs.detections, frames.DETECTIONS_SQL),
    (jobs.vehicle_sightings, frames.VEHICLE_SIGHTINGS_SQL),
    (jobs.body_style_view, views.BODY_STYLE_VIEW_SQL),
    (jobs.color_view, views.COLOR_VIEW_SQL),
    (jobs.make_model_year_view, views.MAKE_MODEL_YEAR_VIEW_SQL),
    (jobs.car_box_view, views.CAR_BOX_VIEW_SQL),
    (jobs.car_confidence_view, views.CAR_CONFIDENCE_VIEW_SQL),
    (jobs.country_view, views.COUNTRY_VIEW_SQL),
    (jobs.plate_box_view, views.PLATE_BOX_VIEW_SQL),
    (jobs.plate_confidence_view, views.PLATE_CONFIDENCE_VIEW_SQL),
    (jobs.daily_traffic, traffic.DAILY_TRAFFIC_SQL),
    (jobs.hourly_traffic, traffic.HOURLY_TRAFFIC_SQL),
    (jobs.plate_sighting_history, traffic.PLATE_SIGHTING_HISTORY_SQL),
    (jobs.top_plates, traffic.TOP_PLATES_SQL),
    (jobs.vehicle_mix_by_day, traffic.VEHICLE_MIX_BY_DAY_SQL),
    (jobs.country_mix_by_day, traffic.COUNTRY_MIX_BY_DAY_SQL),
    (jobs.plates_with_conflicting_makes, traffic.PLATES_WITH_CONFLICTING_MAKES_SQL),
    (jobs.make_model_counts, traffic.MAKE_MODEL_COUNTS_SQL),
    (jobs.heavy_hitter_plates_approx, traffic.HEAVY_HITTER_PLATES_SQL),
    (jobs.populate_dashboard, traffic.DASHBOARD_SQL),
    (jobs.vehicle_registry, vehicles.VEHICLE_REGISTRY_SQL),
    (jobs.confidence_reliability, vehicles.CONFIDENCE_RELIABILITY_SQL),
    (jobs.resolve_plate_misreads, vehicles.RESOLVE_PLATE_MISREADS_SQL),
    (jobs.integrity_report, quality.INTEGRITY_REPORT_SQL),
    (jobs.integrity_report_null_safe, quality.INTEGRITY_REPORT_NULL_SAFE_SQL),
    (jobs.orphan_cars, quality.ORPHAN_CARS_SQL),
    (jobs.daily_quality_report, quality.DAILY_QUALITY_REPORT_SQL),
    (jobs.build_lake, quality.LAKE_COUNTS_SQL),
    (jobs.validate_lake, quality.VALIDATE_LAKE_SQL),
    (jobs.register_tables, quality.LAKE_COUNTS_SQL),
    (jobs.quarantine_bad_frames, hygiene.QUARANTINE_BAD_FRAMES_SQL),
    (jobs.frame_id_collisions, hygiene.FRAME_ID_COLLISIONS_SQL),
    (jobs.retention_tiers, hygiene.RETENTION_TIERS_SQL),
    (jobs.duplicate_log_files, rawzone.DUPLICATE_LOG_FILES_SQL),
    (jobs.basename_collisions, rawzone.BASENAME_COLLISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, job, sql):
    assert compare(job(spark, sf), sf, sql) is None


@pytest.mark.parametrize("job,sql", [
    (jobs.detections, frames.DETECTIONS_SQL),
    (jobs.daily_traffic, traffic.DAILY_TRAFFIC_SQL),
    (jobs.populate_dashboard, traffic.DASHBOARD_SQL),
    (jobs.vehicle_registry, vehicles.VEHICLE_REGISTRY_SQL),
    (jobs.confidence_reliability, vehicles.CONFIDENCE_RELIABILITY_SQL),
    (jobs.resolve_plate_misreads, vehicles.RESOLVE_PLATE_MISREADS_SQL),
    (jobs.integrity_report, quality.INTEGRITY_REPORT_SQL),
    (jobs.quarantine_bad_frames, hygiene.QUARANTINE_BAD_FRAMES_SQL),
    (jobs.plate_sighting_history, traffic.PLATE_SIGHTING_HISTORY_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_odd_tables_match_reference_sql(spark, data_dir, job, sql):
    odd = f"{data_dir}/odd"
    assert compare(job(spark, odd), odd, sql) is None


def test_lookup_usage_matches_reference_sql(spark, data_dir):
    from platelake.operators import lookup

    for folder in ("sf0.01", "odd"):
        src = f"{data_dir}/{folder}"
        assert compare(jobs.lookup_usage_daily(spark, src), src, lookup.LOOKUP_USAGE_DAILY_SQL) is None
