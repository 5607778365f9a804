"""Physical plan checks: pruning, pushdown, shuffles and no Python on the hot path."""

import contextlib
import io

from platelake.operators import lookup as lu
from platelake.plans import jobs, lake_jobs
from platelake.sources import lake as lk


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def nodes(text: str) -> list[str]:
    """Operator names in the formatted plan's detail section, in order."""
    return [line.split(")", 1)[1].strip() for line in text.splitlines() if line.startswith("(")]


def read_schemas(text: str) -> list[str]:
    return [line.split(":", 1)[1].strip() for line in text.splitlines() if line.startswith("ReadSchema:")]


def test_per_detection_tables_read_one_leaf_and_never_shuffle(spark, sf):
    text = plan(jobs.body_style_table(spark, sf))
    assert not any(n.startswith("Exchange") for n in nodes(text))
    (schema,) = read_schemas(text)
    assert "bodyStyle" in schema and "makeModelYear" not in schema and "warpedBox" not in schema


def test_dedup_tables_shuffle_once_after_partial_aggregate(spark, sf):
    text = plan(jobs.plate_table(spark, sf))
    names = nodes(text)
    assert sum(n.startswith("Exchange") for n in names) == 1
    assert sum(n.startswith("HashAggregate") for n in names) == 2
    assert "car:" not in read_schemas(text)[0]


def test_no_python_in_lake_and_dashboard_plans(spark, sf):
    for job in (jobs.car_table, jobs.daily_traffic, jobs.integrity_report, jobs.plate_sighting_history,
                jobs.serve_lookup_requests, jobs.quarantine_bad_frames):
        text = plan(job(spark, sf))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text, job.__name__


def test_country_lookup_filters_before_the_dedup(spark, sf):
    text = plan(jobs.lookup_plates_by_country(spark, sf))
    lines = [line for line in text.splitlines() if line.startswith("(")]
    filters = [i for i, line in enumerate(lines) if "Filter" in line]
    aggregates = [i for i, line in enumerate(lines) if "HashAggregate" in line]
    assert max(filters) < min(aggregates)


def test_lookup_on_stored_lake_pushes_filters_and_prunes_days(spark, sf, scratch):
    lake_jobs.build_lake(spark, jobs.read_frames(spark, sf), f"{scratch}/lake")
    tables = lk.read_lake(spark, f"{scratch}/lake", with_event_date=True)
    text = plan(lu.lookup(tables, "plate", {"countryName": "France"}, 10))
    assert "PushedFilters: [IsNotNull(countryName), EqualTo(countryName,France)]" in text
    dated = plan(lu.lookup(tables, "plate", {"createDateTime": "2025-01-20 07:29:59"}, 10))
    assert "PartitionFilters: [isnotnull(event_date" in dated and "= 2025-01-20" in dated
    assert "event_date" not in lu.lookup(tables, "plate", {}, 1, as_json=False).columns


def test_replay_broadcasts_only_the_requested_values(spark, sf):
    text = plan(jobs.serve_lookup_requests(spark, sf))
    assert "LeftSemi" in text
    assert "BroadcastExchange" in text
