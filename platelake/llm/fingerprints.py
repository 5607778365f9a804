"""Order-free fingerprints of documents: sums of wide vectors hashed from their paragraphs.

A paragraph is one line. It is hashed to a vector, and a document's
fingerprint is the sum of its paragraphs' vectors, each place modulo a power
of two. So equal paragraphs in another order give an equal fingerprint, and
adding or taking away a paragraph's vector updates a stored one without the
rest of the text.

A vector has two parts. ``DIGEST`` places of 64 bits hold a cryptographic
digest of the paragraph: they tell different texts apart. ``LANES`` places of
32 bits hold +1 or -1 for each run of ``WINDOW`` bytes: their sums differ in
length by about the number of runs that two texts do not share, which
estimates how alike they are. Paragraphs shorter than a run count as one.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platelake.llm.common import text_blocks
from platelake.llm.shingles import mixed

DIGEST, LANES, WINDOW = 8, 256, 16
#: Characters hashed at once in a task.
BLOCK_CHARS = 1_000_000
SUMS = np.dtype([("digest", "<u8", DIGEST), ("lanes", "<u4", LANES)])


def paragraph_sums(texts: list[str | None]) -> np.ndarray:
    """The fingerprint of each text, as an array of ``SUMS``; a null text counts as empty."""
    parts = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    sums = np.zeros(len(parts), SUMS)
    if not parts:
        return sums
    joined = b"\n".join([*parts, b""])
    raw = np.frombuffer(joined, np.uint8)
    breaks = raw == 10
    ends = np.flatnonzero(breaks)
    lengths = np.diff(ends, prepend=-1) - 1
    sizes = np.array([len(part) + 1 for part in parts])
    first = np.searchsorted(ends, np.cumsum(sizes) - sizes)
    digests = np.frombuffer(b"".join(
        hashlib.blake2b(line, digest_size=8 * DIGEST).digest() for line in joined[:-1].split(b"\n")
    ), "<u8").reshape(-1, DIGEST)
    sums["digest"] = np.add.reduceat(digests, first, axis=0)

    short = np.flatnonzero((lengths > 0) & (lengths < WINDOW))
    keys, owners = [digests[short, 0]], [np.searchsorted(first, short, "right") - 1]
    if len(raw) > WINDOW:
        runs = raw.astype(np.uint64)
        for step in (1, 2, 4):  # 8 bytes at every place as one number
            runs = runs[:-step] | runs[step:] << np.uint64(8 * step)
        runs = mixed(runs[: -WINDOW // 2] ^ mixed(runs[WINDOW // 2 :]))
        before = np.concatenate([[0], np.cumsum(breaks)])
        whole = before[WINDOW:] == before[:-WINDOW]
        keys.append(runs[whole])
        owners.append(np.repeat(np.arange(len(parts)), sizes)[: len(whole)][whole])
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    lanes = (keys >> np.uint64(32)) % np.uint64(LANES)
    signs = 1.0 - 2.0 * (keys & np.uint64(1))
    counted = np.bincount(owners * LANES + lanes.astype(np.int64), signs, minlength=len(parts) * LANES)
    sums["lanes"] = counted.astype(np.int64).reshape(-1, LANES)
    return sums


def written_out(sums: np.ndarray) -> list[str]:
    """Each fingerprint as text."""
    return [base64.b64encode(row.tobytes()).decode() for row in sums]


def read_back(fingerprints: Iterable[str]) -> np.ndarray:
    """The sums that ``written_out`` made text of."""
    return np.frombuffer(b"".join(map(base64.b64decode, fingerprints)), SUMS)


def likeness(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How alike the texts of two fingerprints are, from 0 (no run shared) to 1 (the same runs).

    Estimates twice the shared runs over all runs, each run weighted by how
    often a text repeats it, within about 0.06. Texts without any run are
    alike.
    """
    length = lambda lanes: np.square(lanes.view(np.int32).astype(float)).sum(axis=1)
    one, other = (np.ascontiguousarray(sums["lanes"]) for sums in (some, others))
    both = length(one) + length(other)
    return np.clip(1 - length(one - other) / np.where(both, both, 1), 0, 1)


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text column; null counts as empty."""

    @F.pandas_udf("string")
    def hashed(texts: pd.Series) -> pd.Series:
        values = [None if text is None else str(text) for text in texts]
        return pd.Series([
            found for start, end in text_blocks(values, BLOCK_CHARS) for found in written_out(paragraph_sums(values[start:end]))
        ], dtype=object)

    return hashed(text)


def revised(stored: Column | str, added: Column | str, removed: Column | str) -> Column:
    """A stored fingerprint after paragraphs (lists of texts without line breaks) came and went.

    Equals the fingerprint of the revised text. A text that was empty before
    holds one empty paragraph, and so does one that lost all of its text.
    Null lists change nothing; a null fingerprint stays null.
    """

    @F.pandas_udf("string")
    def summed(old: pd.Series, come: pd.Series, gone: pd.Series) -> pd.Series:
        known = old.notna().to_numpy()
        sums = read_back(old[known]).copy()
        for lists, sign in ((come[known], 1), (gone[known], -1)):
            counts = [0 if paragraphs is None else len(paragraphs) for paragraphs in lists]
            vectors = paragraph_sums([p for paragraphs in lists if paragraphs is not None for p in paragraphs])
            owners = np.repeat(np.arange(len(counts)), counts)
            for place in SUMS.names:
                change = vectors[place] if sign > 0 else np.negative(vectors[place])
                np.add.at(sums[place], owners, change)
        out = np.full(len(old), None, object)
        out[known] = written_out(sums)
        return pd.Series(out)

    return summed(stored, added, removed)


def _with_following(documents: DataFrame) -> DataFrame:
    """Ranges of ids, one to a partition and in order, each ended by the document that follows it.

    Only that one document of a range is sent twice. ``follows`` marks it.
    """
    spark = documents.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / ranges for k in range(ranges)]
    least, cuts = documents.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares, 100 * ranges)).first()
    # One id for each partition: a bound that the settings give, not the data.
    starts = np.unique(np.array([] if least is None else [least, *cuts], np.int64))

    @F.arrow_udf("array<int>")
    def places(ids: pa.Array) -> pa.Array:
        values = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        own = np.maximum(np.searchsorted(starts, values, "right") - 1, 0)
        opens = starts[own] == values if len(starts) else np.ones(len(values), bool)
        previous = (own - 1) % max(len(starts), 1)
        return pa.array([[a, b] if first else [a] for a, b, first in zip(own, previous, opens)], pa.list_(pa.int32()))

    return documents.select("doc_id", "text", F.posexplode(places("doc_id")).alias("follows", "range")).repartitionById(
        max(len(starts), 1), "range"
    ).sortWithinPartitions("follows", F.col("doc_id").asc_nulls_last(), "text")


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each document, its edited text and the document after it."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        if held is not None:
            rows = pa.concat_tables([held, rows])
        held = rows.slice(rows.num_rows - 1)
        texts = [text or "" for text in rows.column("text").to_pylist()]
        sums = np.concatenate([paragraph_sums(texts[start:end]) for start, end in text_blocks(texts, BLOCK_CHARS)])
        own = rows.column("follows").to_numpy()[:-1] == 0
        for start, end in text_blocks(texts[:-1], BLOCK_CHARS):
            edited = [
                text[: len(text) - len(text) // 2] + after[: len(text) // 2]
                for text, after in zip(texts[start:end], texts[start + 1 : end + 1])
            ]
            changed = paragraph_sums(edited)
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id").slice(start, end - start).combine_chunks(),
                "n_chars": pa.array([len(text) for text in texts[start:end]], pa.int64()),
                "edited_sha256": [hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest() for text in edited],
                "fingerprint": written_out(sums[start:end]),
                "edited_fingerprint": written_out(changed),
                "near_edited": likeness(sums[start:end], changed),
                "near_next": likeness(sums[start:end], sums[start + 1 : end + 1]),
            }).filter(pa.array(own[start:end]))


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint every document, and its text with the second half taken from the next document.

    The next document has the next larger ``doc_id``; the last one's is the
    first. Returns ``doc_id``, ``n_chars`` (code points), ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, and how alike the document is to
    its edited text (``near_edited``) and to the next document
    (``near_next``). Null texts count as empty. Rows that repeat an id follow
    one another by text, rows without an id come last; every row is returned.
    Other columns are ignored.
    """
    return _with_following(documents).mapInArrow(
        _compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with their fingerprints and those of their edited texts."""
    return edited_fingerprints(spark.read.parquet(f"{sf_dir}/documents.parquet"))
