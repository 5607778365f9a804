"""A copy of the lake for a wide circle of users, without plate texts."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platelake.schema import LAKE_TABLES
from platelake.sources.lake import read_table, table_path, write_table
from platelake.sources.versions import current, new_version

#: Tables that hold plate texts.
_WITH_TEXT = ("car", "plate")


def pseudonym(text: Column | str, secret: str) -> Column:
    """A keyed hash (HMAC-SHA-256) of each text; null stays null.

    Equal texts get equal pseudonyms wherever the secret is the same. The
    secret travels inside the function that tasks run. A built-in hash would
    need it as a literal, which query plans and event logs show.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = secret.encode()

    @F.pandas_udf("string")
    def hidden(texts: pd.Series) -> pd.Series:
        return pd.Series([
            None if text is None else hmac.digest(key, str(text).encode("utf-8", "surrogatepass"), "sha256").hex() for text in texts
        ], dtype=object)

    return hidden(text)


def share_lake(spark: SparkSession, root: str, shared: str, secret: str) -> DataFrame:
    """Publish a copy of the lake under ``root`` in ``shared``, with pseudonyms for plate texts.

    Empty texts get a pseudonym as well, null texts none. All other columns
    stay as they are. Readers of an earlier copy are not disturbed. Returns
    the rows of ``car`` and ``plate`` that carry each pseudonym.
    """
    source = current(spark, root)
    with new_version(spark, shared) as folder:
        for table in LAKE_TABLES:
            rows = read_table(spark, source, table, with_event_date=True)
            if table in _WITH_TEXT:
                rows = rows.withColumn("plateText", pseudonym("plateText", secret))
            write_table(rows, table_path(folder, table))
    counted = [
        read_table(spark, folder, table).where("plateText is not null").groupBy(F.col("plateText").alias("pseudonym")).agg(
            *(F.count("*").alias(f"{name}_rows") if name == table else F.lit(0).cast("long").alias(f"{name}_rows") for name in _WITH_TEXT)
        ) for table in _WITH_TEXT
    ]
    return counted[0].union(counted[1]).groupBy("pseudonym").agg(F.sum("car_rows").alias("car_rows"), F.sum("plate_rows").alias("plate_rows"))
