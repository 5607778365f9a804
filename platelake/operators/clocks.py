"""Believable event times for log files whose camera had no clock, or a wrong one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platelake.functions import parse_event_time
from platelake.operators.frames import with_event_time
from platelake.operators.rawzone import file_digests, parsed_frames
from platelake.schema import FRAME_SCHEMA
from platelake.session import written


def with_believable_times(logs: DataFrame, longest_delay_days: float = 31) -> DataFrame:
    """Frames of the files that parse, with ``createDateTime`` repaired and its ``source``.

    The recorded time counts (``clock``) when it is no later than the file's
    arrival and at most the longest delay before it. Otherwise the arrival
    stands in for it (``arrival``). A re-sent file arrived when the first file
    with the same bytes did, so it keeps that one's time. The raw time text
    stays in ``timestamp``; jobs that take frames with a ``createDateTime`` go
    by that.

    Only contents that arrived more than once are joined back to their files,
    by digest, so most frames are never matched with anything.
    """
    digests = written(file_digests(logs), "file-digests")
    resent = digests.groupBy("n", "digest").agg(
        F.min("modified_at").alias("first_arrival"), F.count("*").alias("copies")
    ).where("copies > 1").drop("copies")
    frames = parsed_frames(logs).select(
        "path", "modified_at", F.length("content").alias("n"), F.sha2("content", 256).alias("digest"), "frame.*"
    ).join(resent, ["n", "digest"], "left")
    arrival, clock = F.coalesce("first_arrival", "modified_at"), parse_event_time("timestamp")
    delay = F.unix_micros(arrival) - F.unix_micros(clock)
    trusted = F.coalesce(delay.between(0, round(longest_delay_days * 86_400_000_000)), F.lit(False))
    return with_event_time(frames.select(
        "path", *(field.name for field in FRAME_SCHEMA.fields), F.when(trusted, clock).otherwise(arrival).alias("createDateTime"),
        F.when(trusted, "clock").otherwise("arrival").alias("source"),
    ))
