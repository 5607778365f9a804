"""Properties: dedup is idempotent and partition-independent; two parsers of the time rule agree."""


from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from platelake.functions import parse_event_time
from platelake.operators import lookup as lu
from platelake.operators import tables as tb
from platelake.operators.frames import explode_detections
from platelake.plans import jobs


def _keys(df, keys):
    return sorted(map(tuple, df.select(*keys).collect()), key=repr)


def test_dedup_is_idempotent_and_independent_of_partitioning(spark, sf):
    det = explode_detections(jobs.read_frames(spark, sf))
    once = tb.car_rows(det)
    assert once.count() == tb.dedup_by(once, tb.CAR_KEY).count()
    spread = tb.car_rows(det.repartition(7))
    assert _keys(once, tb.CAR_KEY) == _keys(spread, tb.CAR_KEY)
    plates = tb.plate_rows(det.repartition(5, "frame_id"))
    assert _keys(plates, tb.PLATE_KEY) == _keys(tb.plate_rows(det), tb.PLATE_KEY)


def test_detections_equal_summed_list_sizes(spark, sf):
    frames = jobs.read_frames(spark, sf)
    total = sum(len(r["plates"] or []) for r in frames.select("plates").collect())
    assert explode_detections(frames).count() == total


_digits = st.text(alphabet="0123456789", min_size=1, max_size=3)
_texts = st.one_of(
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32)),
    st.builds(lambda y, m, d, h, mi, s, sep, frac, z: f"{y:04d}-{m:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{z}",
              st.integers(1960, 2040), st.integers(1, 12), st.integers(1, 31), st.integers(0, 25),
              st.integers(0, 60), st.integers(0, 60), st.sampled_from([" ", "T", "_"]),
              st.one_of(st.just(""), st.builds(lambda f: "." + f, st.text("0123456789", min_size=1, max_size=7))),
              st.sampled_from(["", "Z", "+01:00"])),
    st.text(max_size=12),
)


# Each example is a Spark job, so examples are generated but not shrunk.
@settings(max_examples=3, deadline=None, phases=[Phase.generate])
@given(st.lists(_texts, min_size=200, max_size=200))
def test_spark_and_python_parsers_agree(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", parse_event_time("t").alias("ts")).collect()
    for row in rows:
        want = lu._parse_time_text(row["t"])
        assert row["ts"] == (want.replace(tzinfo=None) if want else None), row["t"]
