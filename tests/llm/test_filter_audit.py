"""The filter audit against applying the filters one by one, on made-up documents."""

import random
import re
from itertools import permutations
from math import factorial

import pytest

from platelake.llm.filter_audit import audited, path_counts

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def _failed(rows):
    """The letters of the filters that each row fails."""
    seen, failed = set(), {}
    for k in sorted(range(len(rows)), key=lambda k: (rows[k][0] is None, rows[k][0] or 0)):
        text = rows[k][1] or ""
        words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
        failed[k] = "".join(letter for letter, fails in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text), re.search("[#$%&*|]", text), text in seen,
        )) if fails)
        seen.add(text)
    return failed


def _one_by_one(rows, labels):
    failed = _failed(rows)
    good, toxic = ({doc for doc, *marks in labels if marks[place] == 1} for place in (0, 1))
    found, shapley = {}, {}
    for part in {row[2] or "" for row in rows}:
        members = [k for k, row in enumerate(rows) if (row[2] or "") == part]
        for order in permutations("ABCDE"):
            left = members
            for step, letter in enumerate(order):
                gone = [k for k in left if letter in failed[k]]
                left = [k for k in left if letter not in failed[k]]
                fails = sum(letter in failed[k] for k in members)
                shapley[part, letter] = shapley.get((part, letter), 0) + len(gone)
                found[part, "".join(order), step + 1] = (
                    len(left), len(gone), fails - len(gone), sum(failed[k] == letter for k in members),
                    sum(rows[k][0] in good for k in gone), sum(rows[k][0] in toxic for k in gone),
                )
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in found.items()}


def _made_up(seed):
    rng = random.Random(seed)
    texts = [
        None, "", "a few words", "Many Capitals In A Short Text", "100 % #tagged", " ".join(f"w{k}" for k in range(220)),
        "again and " * 300, "\t".join(f"W{k}" for k in range(199)) + "\n\x0b end\xa0of | it", "é" * 500, " \n ",
    ]
    return [(k, rng.choice(texts), rng.choice(["en", "en", "fr", None, ""])) for k in range(120)]


@pytest.mark.parametrize("rows,labels", [
    ([], []),
    ([(1, None, None)], [(1, None, 1)]),
    ([(None, "same", "en"), (None, "same", "fr"), (7, "same", "en"), (7, "same", "en")], [(None, 1, 1), (7, 0, 1)]),
    (_made_up(1), [(k, k % 2, None if k % 5 else 1) for k in range(0, 140, 3)] + [(0, 1, 0), (0, 1, 1)]),
])
def test_equals_applying_the_filters_one_by_one(spark, rows, labels):
    documents = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, lang string, part string")
    marks = spark.createDataFrame([(*row, "clash") for row in labels], "doc_id long, quality int, toxic int, text string")
    found = audited(documents.repartition(3), marks).collect()
    if not any(row[0] is None or row[0] == 7 for row in rows):
        assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == _one_by_one(rows, labels)
    assert len(found) == 600 * len({row[2] or "" for row in rows})


def test_one_copy_stays_where_ids_repeat(spark):
    rows = [(None, "same words", "en"), (7, "same words", "en"), (7, "same words", "en"), (None, None, "en"), (None, "", "en")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = audited(documents, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (first["removed"], first["kept"]) == (3, 2)


def test_paths_through_the_states():
    reaching, leaving = path_counts(4)
    assert all(reaching[s] == factorial(s.bit_count()) and leaving[s] == factorial(4 - s.bit_count()) for s in range(16))
