"""How filters interact: what each one removes in every order of applying them.

A state is the set of filters applied so far; an order of filters is a path
from the empty state to the full one. What a filter removes depends only on
the state before it, so one number for each edge between states answers every
order. Counting the paths that reach an edge's state and those that leave its
target says in how many orders the edge occurs, which weights it in the sum
over all orders (the filter's Shapley value, times the number of orders).

Documents are counted once for each set of filters that they fail. All else
works on these counts, whose number depends on the filters and parts alone.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words are runs of characters other than blank, tab and line breaks.
_BLANKS = r"[\x20\x09-\x0D]+"


def path_counts(filters: int) -> tuple[list[int], list[int]]:
    """For each state (a bit set of filters): orders of reaching it from none, and of going on to all."""
    states = range(1 << filters)
    reaching, leaving = [1] * len(states), [1] * len(states)
    for state in states[1:]:
        reaching[state] = sum(reaching[state ^ 1 << k] for k in range(filters) if state >> k & 1)
    for state in reversed(states[:-1]):
        leaving[state] = sum(leaving[state | 1 << k] for k in range(filters) if not state >> k & 1)
    return reaching, leaving


def edge_removals(counts: DataFrame, filters: int) -> DataFrame:
    """What each filter does after each state, from ``counts`` of documents by ``part`` and ``failed``.

    ``failed`` is the bit set of filters that the documents fail;
    ``documents``, ``good`` and ``toxic`` count them. Returns, for every part,
    state and filter: ``kept``, ``removed``, ``redundant``, ``unique_fails``,
    ``good_lost``, ``toxic_lost``, and ``shapley``, which is the same for all
    states of a filter.
    """
    reaching, leaving = path_counts(filters)
    edges = F.array(*(
        F.struct(
            F.lit(state).alias("state"), F.lit(k).alias("filter"), F.lit(1 << k).alias("bit"),
            F.lit(reaching[state] * leaving[state | 1 << k]).cast("long").alias("orders"),
        )
        for state in range(1 << filters) for k in range(filters) if not state >> k & 1
    ))
    fails, gone = F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("failed").bitwiseAND(F.col("state")) != 0
    total = lambda where, what="documents": F.sum(F.when(where, F.col(what)).otherwise(0))
    per_edge = counts.select("*", F.inline(edges)).groupBy("part", "state", "filter", "orders").agg(
        total(~gone & ~fails).alias("kept"), total(~gone & fails).alias("removed"), total(gone & fails).alias("redundant"),
        total(F.col("failed") == F.col("bit")).alias("unique_fails"), total(~gone & fails, "good").alias("good_lost"),
        total(~gone & fails, "toxic").alias("toxic_lost"),
    )
    over_orders = F.sum(F.col("orders") * F.col("removed")).over(Window.partitionBy("part", "filter"))
    return per_edge.withColumn("shapley", over_orders).drop("orders")


def every_order(edges: DataFrame, names: str) -> DataFrame:
    """The steps of every order of the filters, each read from its edge. ``names`` has a letter for each filter."""
    steps = [
        ("".join(names[k] for k in order), step + 1, sum(1 << k for k in order[:step]), order[step])
        for order in permutations(range(len(names))) for step in range(len(names))
    ]
    # Its size depends on the number of filters alone.
    orders = edges.sparkSession.createDataFrame(steps, "filter_order string, step int, state int, filter int")
    return edges.join(F.broadcast(orders), ["state", "filter"]).drop("state", "filter")


def quality_failures(text: Column) -> list[Column]:
    """Few words; words repeated too often; too many capitals; special characters."""
    words = F.filter(F.split(text, _BLANKS), lambda word: word != "")
    return [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` (language) and ``failed``: the quality filters, then the filter of repeated texts.

    Of documents with one text, all but that with the smallest id fail the
    last filter, whatever their part; where rows repeat that id, or none has
    an id, one of them stays. Null texts count as empty, a null language as
    the empty one. Repeated labels of a document count as one that has what
    any of them has; unlabelled documents are neither good nor toxic.

    Copies are counted before they are compared, so a text that many
    documents share never meets in one task.
    """
    text = F.coalesce("text", F.lit(""))
    bits = [F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(quality_failures(text))]
    judged = documents.select(
        F.col("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
        sum(bits[1:], bits[0]).alias("failed"),
    )
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    copies = judged.join(marks, "doc_id", "left").groupBy(
        "digest", "part", "failed", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")
    ).agg(F.count("*").alias("rows"), F.min("doc_id").alias("least"))
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("least").asc_nulls_last()))
    first = F.when(place == 1, 1).otherwise(0)
    both = F.array(
        F.struct(F.col("failed"), first.alias("documents")),
        F.struct((F.col("failed") + (1 << len(bits))).alias("failed"), (F.col("rows") - first).alias("documents")),
    )
    return copies.withColumn("both", both).select("part", "good", "toxic", F.inline("both")).groupBy("part", "failed").agg(
        F.sum("documents").alias("documents"), F.sum(F.col("documents") * F.col("good")).alias("good"),
        F.sum(F.col("documents") * F.col("toxic")).alias("toxic"),
    )


def audited(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part, order of the five filters A to E, and step.

    ``kept`` and ``removed`` count documents after and in the step;
    ``redundant`` those that fail its filter but went earlier;
    ``unique_fails`` those that fail no other filter; ``good_lost`` and
    ``toxic_lost`` the removed ones with such a label; ``shapley`` what the
    filter removes, summed over all orders. No documents give no rows.
    """
    edges = edge_removals(failure_counts(documents, labels), 5)
    return every_order(edges, "ABCDE").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audited(*(spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels")))
