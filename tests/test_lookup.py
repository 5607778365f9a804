"""Lookup validation and the bulk replay, checked against a brute-force Python version."""

import json
import math

import pytest

from platelake.operators import lookup as lu
from platelake.operators import tables as tb
from platelake.operators.frames import explode_detections
from platelake.plans import jobs
from platelake.schema import LAKE_COLUMNS


def _reason(body):
    try:
        req = json.loads(body)
    except (ValueError, TypeError):
        return "bad_body", None
    if not isinstance(req, dict):
        return "bad_body", None
    if "table_name" not in req:
        return "bad_table", None
    try:
        table, terms, n = lu.validate_request(
            req["table_name"], req.get("filters", {}) if "filters" in req else {},
            req.get("limit", 100) if "limit" in req else 100)
    except lu.LookupError_ as exc:
        return exc.reason, None
    if "filters" in req and req["filters"] is None:
        return "bad_filters", None
    return None, (table, terms, n)


def _matches(rows, terms):
    def ok(row):
        for name, kind, value in terms:
            cell = row[name]
            if cell is None:
                return False
            if kind == "timestamp":
                want = lu._parse_time_text(value).replace(tzinfo=None)
                if cell != want:
                    return False
            elif kind in ("bigint", "double"):
                if float(cell) != float(value):
                    return False
            elif cell != value:
                return False
        return True
    return sum(1 for r in rows if ok(r))


def test_validate_request_rules():
    with pytest.raises(lu.LookupError_) as e:
        lu.validate_request("car", {}, 10)
    assert e.value.reason == "bad_table"
    for table in ("Plate", "plate ", None, 17):
        with pytest.raises(lu.LookupError_):
            lu.validate_request(table, {}, 10)
    for filters in ({"plateText": None}, {"plateText": [1]}, {"plateText": {"a": 1}}, {"frame_id": True},
                    {"nope": "x"}, {"plateText": 5}, {"frame_id": "5"}, {"createDateTime": 5},
                    {"createDateTime": "yesterday"}, [{"plateText": "x"}]):
        with pytest.raises(lu.LookupError_) as e:
            lu.validate_request("plate", filters, 10)
        assert e.value.reason == "bad_filters"
    for limit in (-1, "ten", 2.5, None, True, "", " 5"):
        with pytest.raises(lu.LookupError_) as e:
            lu.validate_request("plate", {}, limit)
        assert e.value.reason == "bad_limit"
    table, terms, n = lu.validate_request("plate", {"platetext": "x' OR '1'='1", "frame_id": 3}, "25")
    assert (table, n) == ("plate", 25)
    assert [t[0] for t in terms] == ["plateText", "frame_id"]


def test_injection_text_is_a_literal(spark, sf):
    out = jobs.lookup(spark, sf, "plate", {"plateText": "x' OR '1'='1"}, 100)
    assert out.count() == 0


def test_records_are_json_with_nulls(spark, sf):
    rec = jobs.lookup(spark, sf, "plate", {}, 5).collect()
    assert len(rec) == 5
    obj = json.loads(rec[0]["record"])
    assert list(obj) == [c for c, _ in LAKE_COLUMNS["plate"]]
    assert all(v is None or isinstance(v, str) for v in obj.values())


def test_bulk_replay_matches_brute_force(spark, sf):
    det = explode_detections(jobs.read_frames(spark, sf))
    lake = {t: tb.public_columns(tb.lake_table(det, t), t).persist() for t in LAKE_COLUMNS}
    requests = jobs.read_source(spark, sf, "lookup_requests")
    served = {r["request_id"]: r for r in lu.serve_requests(requests, lake).collect()}
    rows = {t: df.collect() for t, df in lake.items()}
    seen = set()
    for req in requests.collect():
        if req["request_id"] in seen:
            continue
        seen.add(req["request_id"])
        reason, accepted = _reason(req["body"])
        got = served[req["request_id"]]
        assert got["reason"] == reason, req["body"]
        if accepted is None:
            assert got["status"] == "rejected" and got["rows_returned"] is None
        else:
            table, terms, n = accepted
            assert got["status"] == "ok"
            assert got["rows_returned"] == min(n, _matches(rows[table], terms)), req["body"]
    for df in lake.values():
        df.unpersist()


def test_usage_counts_each_request_once(spark, sf):
    usage = jobs.lookup_usage_daily(spark, sf).collect()
    requests = jobs.read_source(spark, sf, "lookup_requests")
    assert sum(r["requests"] for r in usage) == requests.select("request_id").distinct().count()
    assert not math.isnan(sum(r["rejected"] for r in usage))
