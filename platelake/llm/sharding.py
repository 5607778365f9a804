"""Stable shards for documents by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platelake.session import written

#: No key jumps this often: a million shards take 14 jumps on average.
MOST_JUMPS = 64


def jumps(key: Column, shards: int) -> Column:
    """Where a key lands among ``shards``, as ``shard``, and ``following``: the shard it moves to next.

    The key draws a fixed series of random numbers. Each one says how far the
    number of shards has to grow until the key moves to the newest shard. The
    last such shard below ``shards`` is the key's. No table of shards is
    needed, and of all keys only those whose next jump is a new shard move.
    """
    draw = lambda step: (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) / F.lit(float(2**53))
    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("following"))
    jump = lambda at, step: F.when(at["following"] >= shards, at).otherwise(
        F.struct(
            at["following"].alias("shard"),
            F.floor(F.least((at["following"] + 1) / draw(step), F.lit(2.0**40))).alias("following"),
        )
    )
    return F.aggregate(F.sequence(F.lit(0), F.lit(min(shards, MOST_JUMPS) - 1)), start, jump)


def sharded(documents: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in a shard that only its id and the number of shards decide.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text plus 1; a null text
    has none), ``text_crc32``, ``shard``, ``slot`` (the place in the shard,
    from 0 without gaps) and ``grown_shard`` (the shard if there were one
    more). One row per input row: rows that repeat an id share its shard, and
    rows without an id share one. Slots are numbered in parts of a shard at
    once, so neither a shard nor a repeated id has to pass through one task.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    placed = written(
        documents.select(
            F.col(id_col).alias("id"), (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), jumps(F.col(id_col), shards).alias("jump"),
            F.pmod(F.monotonically_increasing_id(), F.lit(parts)).alias("part"),
        ), "shards",
    ).select("id", "size", "text_crc32", F.col("jump.shard").cast("int").alias("shard"), "jump.following", "part")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    offsets = counts.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "text_crc32", "size"))
    # One row for each shard and part: a bound that the settings give, not the data.
    return placed.withColumn("place", place).join(F.broadcast(offsets), ["shard", "part"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"),
        F.when(F.col("following") == shards, shards).otherwise(F.col("shard")).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards, and where each would be with a 17th."""
    return sharded(spark.read.parquet(f"{sf_dir}/documents.parquet"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
