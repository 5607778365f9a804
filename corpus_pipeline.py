"""From raw documents to token ids: the stages that make a training corpus.

Each stage takes (spark, docs, sf_dir), where ``docs`` has the columns of
the ``documents`` table, and returns what it keeps. Between stages the
documents are written as Parquet and read again, so a lost executor never
costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelake.llm.byte_pairs import encoded, rank_file
from platelake.llm.decontamination import without_benchmark
from platelake.llm.languages import UNKNOWN, identified, learn_languages
from platelake.llm.near_duplicates import without_copies
from platelake.llm.personal_data import learn_tagger, masked
from platelake.session import written

#: Phrases per letter above which a text is in none of the languages.
MOST_PHRASES = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents without letters, and those in no language that the labels teach."""
    taken = {name.lower() for name in docs.columns}
    names = []
    for name in ("predicted language", "language score", "language phrases"):
        while name in taken:
            name += "_"
        names.append(name)
    judged = identified(docs, learn_languages(docs), names=tuple(names))
    return judged.where((F.col(names[0]) != UNKNOWN) & (F.col(names[2]) <= MOST_PHRASES)).select(*map(_named, docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return without_copies(docs)


def unseen_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def no_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters again."""
    clean = masked(docs, learn_tagger(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: ``doc_id``, ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit integers)."""
    return encoded(docs, rank_file()).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids"
    )


def _named(column: str):
    return F.col("`" + column.replace("`", "``") + "`")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark", unseen_benchmark),
    ("personal data", no_personal_data),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the whole ``documents`` table through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
