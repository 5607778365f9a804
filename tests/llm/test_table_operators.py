import math
import random
from datetime import datetime

import numpy as np
import pytest

from platelake.llm import embeddings, training_order
from platelake.llm.byte_pairs import BytePairs, rank_file
from platelake.llm.preferences import preference_pairs
from platelake.llm.sharding import sharded
from platelake.llm.url_lists import active_listings


@pytest.mark.parametrize("cell,chunk", [(10_000, 4_096), (25, 8)])
def test_vector_links_equal_those_of_all_pairs(spark, monkeypatch, cell, chunk):
    monkeypatch.setattr(embeddings, "CELL_VECTORS", cell)
    monkeypatch.setattr(embeddings, "CHUNK_VECTORS", chunk)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 8))
    vectors = [(centres[k % 6] + draw.normal(0, 0.02 * (k % 9), 8)).tolist() for k in range(120)]
    vectors += [vectors[0], [v * 3 for v in vectors[1]]]
    odd = [None, [0.0] * 8, [math.nan] + [1.0] * 7, [None] + [1.0] * 7, [], [1.0, 0.0], [2.0, 0.0], [math.inf] * 8, [1e300] * 8]
    rows = [(k, v, "clash") for k, v in enumerate(vectors + odd)]
    found = {r["vec_id"]: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string")).collect()}
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    units = np.vstack([units, np.full(8, 8**-0.5)])
    near = units @ units.T >= 0.95
    label = np.arange(len(units))
    for _ in range(len(units)):
        label = np.array([label[row].min() for row in near])
    ids = [*range(len(vectors)), len(rows) - 1]
    assert [found[k]["n_links"] for k in ids] == (near.sum(1) - 1).tolist()
    assert [found[k]["component_id"] for k in ids] == [ids[k] for k in label]
    first = len(vectors)
    assert [(found[k]["n_links"], found[k]["component_id"]) for k in range(first, first + 8)] == [
        (0, first), (0, first + 1), (0, first + 2), (0, first + 3), (0, first + 4), (1, first + 5), (1, first + 5), (0, first + 7)]
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_shards_are_even_gapless_and_grow_consistently(documents):
    rows = [(k, f"text {k}" if k % 7 else None) for k in range(3_000)] + [(5, "other"), (5, "text 5"), (None, "é"), (None, None)]
    found, grown = sharded(documents(rows), 16).collect(), sharded(documents(rows), 17).collect()
    shards = {s: sorted(r["slot"] for r in found if r["shard"] == s) for s in range(16)}
    assert all(slots == list(range(len(slots))) and 120 < len(slots) < 260 for slots in shards.values())
    wider = {r["doc_id"]: r["shard"] for r in grown}
    assert all(r["grown_shard"] == wider[r["doc_id"]] and r["grown_shard"] in (r["shard"], 16) for r in found)
    assert 100 < sum(r["grown_shard"] == 16 for r in found) < 260
    assert sorted(r["size"] for r in found if r["doc_id"] is None) == [1, 3]
    assert sharded(documents([]), 16).count() == 0


# The turns are made up for the test.
def test_preference_pairs_share_their_prompt(spark):
    turns = [("chosen", 0, "user", "Hi"), ("chosen", 1, "assistant", "Yes"), ("rejected", 0, "user", "Hi"), ("rejected", 1, "assistant", "No <|end|>"),
             ("rejected", 1, "assistant", "No <|end|>")]
    rows = [(1, *t) for t in turns] + [(2, "chosen", 0, None, None), (3, "rejected", 0, "assistant", "x"), (3, "chosen", 0, "assistant", "x"), (None, "chosen", 0, "user", "a"), (4, "other", 0, "user", "a")]
    found = {r["pair_id"]: r for r in preference_pairs(spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string")).collect()}
    assert set(found) == {1, 2, 3}
    one = found[1]
    assert one["prompt"] == "<|user|>\nHi<|end|>\n" and one["chosen"] == "<|assistant|>\nYes<|end|>\n"
    assert [one["chosen"][s["start"] : s["end"]] for s in one["chosen_mask"]] == ["Yes<|end|>"]
    assert [one["rejected"][s["start"] : s["end"]] for s in one["rejected_mask"]] == ["No < |end|><|end|>"]
    assert (found[2]["prompt"], found[2]["chosen"], found[2]["rejected"]) == ("", "<|unknown|>\n<|end|>\n", "")
    assert (found[3]["prompt_turns"], found[3]["chosen"], found[3]["rejected"], found[3]["chosen_mask"]) == (1, "", "", [])


def test_captures_meet_the_lists_of_their_time(spark):
    day = lambda d: datetime(2024, 1, d)
    entries = spark.createDataFrame(
        [("spam", "Example.com", True, day(5)), ("spam", "example.com", True, day(6)), ("spam", "example.com", False, day(10)), ("bad", "a.example.com", True, day(8)),
         ("bad", None, True, day(1)), ("bad", "b.org", None, day(1)), ("tie", "c.org", True, day(3)), ("tie", "c.org", False, day(3))],
        "list_name string, domain string, listed boolean, changed_at timestamp")
    pages = [(1, "http://a.example.com/x", day(4)), (2, "http://a.example.com/x", day(5)), (3, "https://A.example.com", day(9)), (4, "http://a.example.com", day(10)),
             (5, "http://notexample.com", day(9)), (6, None, day(9)), (7, "not a url", day(9)), (8, "http://example.com", None), (9, "http://c.org", day(4)), (9, "http://c.org", day(4))]
    frame = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, fetched_at timestamp, domain string")
    found = sorted((r["page_id"], r["lists"]) for r in active_listings(frame, entries).collect())
    assert found == [(1, []), (2, ["spam"]), (3, ["bad", "spam"]), (4, ["bad"]), (5, []), (6, []), (7, []), (8, []), (9, ["tie"]), (9, ["tie"])]


def test_hosts_are_found_in_urls_with_any_characters(spark):
    day = datetime(2024, 1, 2)
    entries = spark.createDataFrame([("bad", "example.com", True, datetime(2024, 1, 1))], "list_name string, domain string, listed boolean, changed_at timestamp")
    urls = ["http://example.com/a b|c", "https://my_host.Example.com.:80/x", "http://me:x@y@example.com?q", "//example.com#a", "http://[::1]:80/",
            "http://other.org/@example.com", "http://other.org?u=http://example.com", "example.com", "http:///x"]
    rows = [(k, url, day) for k, url in enumerate(urls)]
    found = active_listings(spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp"), entries).orderBy("page_id").collect()
    assert [r["host"] for r in found] == ["example.com", "my_host.example.com", "example.com", "example.com", "[::1]", "other.org", "other.org", None, None]
    assert [r["blocked"] for r in found] == [True] * 4 + [False] * 5


def test_every_slot_is_taken_once():
    for size in (1, 2, 5, 64, 1_000, 4_097):
        slots = training_order.permuted(np.arange(size), size, key=3)
        assert sorted(slots.tolist()) == list(range(size))
    assert not np.array_equal(training_order.permuted(np.arange(100), 100, 1), training_order.permuted(np.arange(100), 100, 2))


def test_shards_hold_the_documents_in_order(spark, documents, scratch):
    draw = random.Random(1)
    texts = [None, "", "long " * 5_000, *(" ".join(draw.choices(["some", "words", "in", "order"], k=draw.randrange(60))) for _ in range(60))]
    documents([(k if k else None, text) for k, text in enumerate(texts)]).repartition(5).write.parquet(f"{scratch}/docs")
    table = training_order.positioned(spark, f"{scratch}/docs")
    ranks = rank_file()
    index = training_order.write_training_order(table, f"{scratch}/out", ranks, row_tokens=16, shard_documents=25).orderBy("slot").collect()
    assert [r["slot"] for r in index] == list(range(len(texts))) and {r["shard"] for r in index} == {0, 1, 2}
    pairs = BytePairs(ranks)
    for row in index:
        first, last = row["first_token"], row["first_token"] + row["n_tokens"]
        rows = training_order.read_rows(f"{scratch}/out", row["shard"], first // 16, last // 16 - first // 16 + 1, row_tokens=16).ravel()
        ids = rows[first % 16 :][: row["n_tokens"] + 1]
        assert ids[-1] == len(pairs.ranks) and pairs.decode(ids[:-1].astype("<u4").tobytes()).decode() == (texts[row["doc_id"] or 0] or "")


def test_an_empty_table_has_an_empty_order(spark, documents, scratch):
    documents([]).write.parquet(f"{scratch}/docs")
    assert training_order.write_training_order(training_order.positioned(spark, f"{scratch}/docs"), f"{scratch}/out", rank_file()).count() == 0
