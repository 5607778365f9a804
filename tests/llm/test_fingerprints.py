"""Document fingerprints against a plain restatement of the rules, on small made-up texts."""

import hashlib
import random

import numpy as np
import pytest

from platelake.llm import fingerprints as fp
from pyspark.sql import functions as F

LINES = [" ".join(random.Random(k).choices("amber birch cedar delta ember fjord grove haven inlet".split(), k=30)) for k in range(40)]


def _one(text):
    return fp.written_out(fp.paragraph_sums([text]))[0]


def test_order_of_paragraphs_does_not_matter_but_words_do():
    text = "\n".join(LINES)
    assert _one(text) == _one("\n".join(reversed(LINES)))
    assert _one("one two\nthree") != _one("two one\nthree")
    assert _one("a\n\nb") != _one("a\nb") and _one("") == _one(None)


def test_blocks_do_not_change_a_fingerprint():
    texts = ["", "short", None, "\n", *("\n".join(LINES[k:]) for k in range(40)), "x" * 200_000, "é漢🙂" * 9]
    together = fp.written_out(fp.paragraph_sums(texts))
    assert together == [_one(text) for text in texts]


@pytest.mark.parametrize("shared", [0, 10, 20, 30, 40])
def test_likeness_follows_the_shared_part(shared):
    other = [line[::-1] for line in LINES]
    near = fp.likeness(*(fp.paragraph_sums(["\n".join(lines)]) for lines in (LINES, LINES[:shared] + other[shared:])))
    assert near[0] == pytest.approx(shared / 40, abs=0.2)
    assert (near[0] == 1) == (shared == 40)


def test_stored_fingerprints_follow_insertions_and_deletions(spark):
    rows = [(1, _one("\n".join(LINES)), LINES[:3], ["new line", ""]), (2, _one("a"), None, None), (3, None, ["a"], [])]
    table = spark.createDataFrame(rows, "id int, stored string, gone array<string>, come array<string>")
    found = {r["id"]: r["now"] for r in table.select("id", fp.revised("stored", "come", "gone").alias("now")).collect()}
    assert found == {1: _one("\n".join(LINES[3:] + ["new line", ""])), 2: _one("a"), 3: None}


def _expected(rows):
    """Next document by id, half of the text exchanged, one row after another."""
    texts = [text or "" for _, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is not None, r[1] or ""))]
    found = []
    for text, after in zip(texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        found.append((len(text), hashlib.sha256(edited.encode()).hexdigest(), _one(text), _one(edited)))
    return sorted(found)


@pytest.mark.parametrize("rows", [
    [],
    [(5, "only one")],
    [(9, None), (2, ""), (4, "x" * 100_000), (7, "🙂é漢字"), (8, "plain text"), (1, "plain text")],
    [(3, "b"), (3, "a"), (3, "a"), (None, "no id"), (None, None), (1, "first")],
    [(k * k - 300, f"document {k} " * (k % 7)) for k in range(200)],
])
def test_next_documents_meet_across_partitions(spark, documents, rows):
    found = fp.edited_fingerprints(documents(rows).repartition(3)).collect()
    assert sorted((r["n_chars"], r["edited_sha256"], r["fingerprint"], r["edited_fingerprint"]) for r in found) == _expected(rows)
    assert sorted(r["doc_id"] or 0 for r in found) == sorted(row[0] or 0 for row in rows)
    for r in found:
        pair = [fp.read_back([r[name]]) for name in ("fingerprint", "edited_fingerprint")]
        assert r["near_edited"] == fp.likeness(*pair)[0]


def test_fingerprint_column(spark, documents):
    rows = [(1, None), (2, "a\nb"), (3, "b\na")]
    found = documents(rows).select("doc_id", fp.fingerprint("text").alias("f")).orderBy("doc_id").collect()
    assert [r["f"] for r in found] == [_one(text) for _, text in rows]
    assert np.all(fp.likeness(fp.read_back([found[1]["f"]]), fp.read_back([found[2]["f"]])) == 1)
