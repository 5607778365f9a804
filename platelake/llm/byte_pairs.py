"""Byte-level BPE over whole blocks of text by replaying the merges in rank order.

Instead of merging each word on its own, all new words of a block are laid
out as one linked list of tokens. An inverted index from merge rank to token
positions is then worked off from the lowest rank up: each merge is applied
at all its positions at once, and only the pairs that touch a merged
position are looked up again and filed in the index.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelake.llm.common import text_blocks

#: Splits a text into the words that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_CHARS = 2_000_000
#: Encoded words and stretches that a task keeps for later blocks; when there are more, it starts afresh.
KEPT_WORDS = 300_000

_BESIDE = re.compile(r" (?:\s|$)|\s ")
_NEVER = np.iinfo(np.int64).max


class BytePairs:
    """The vocabulary of a rank file: encodes words of a block together, decodes ids."""

    def __init__(self, rank_lines: bytes):
        self.ranks = self.read(rank_lines)
        self.pieces = {rank: token for token, rank in self.ranks.items()}
        self.singles = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        merges = [
            (self.ranks[token[:k]] << 32 | self.ranks[token[k:]], rank)
            for token, rank in self.ranks.items()
            for k in range(1, len(token))
            if token[:k] in self.ranks and token[k:] in self.ranks
        ]
        table = np.array(sorted(merges) or [(_NEVER, _NEVER)], np.int64)
        self.pair_keys, self.pair_ranks = np.ascontiguousarray(table[:, 0]), np.ascontiguousarray(table[:, 1])
        self.words: dict[str, bytes] = {}
        self.stretches: dict[str, bytes] = {}

    @staticmethod
    def read(rank_lines: bytes) -> dict[bytes, int]:
        """The rank of each token, from lines of a base64 token and its rank."""
        pairs = (line.split() for line in rank_lines.splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, rank in pairs}

    def _merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each pair merges, or a value above all ranks."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NEVER)

    def replay(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word (none of them empty), as little-endian unsigned 32-bit integers."""
        sizes = np.array([len(word) for word in words])
        ends = np.cumsum(sizes)
        token = np.append(self.singles[np.frombuffer(b"".join(words), np.uint8)], -1)
        stop = len(token) - 1  # a place beyond all words, so that every position has neighbours
        after, before = np.arange(1, stop + 2), np.arange(-1, stop)
        after[ends - 1] = after[stop] = stop
        before[ends - sizes] = before[stop] = stop
        due = np.full(stop + 1, _NEVER)
        due[:stop] = np.where(after[:stop] < stop, self._merge_ranks(token[:stop], token[after[:stop]]), _NEVER)
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def file(positions: np.ndarray) -> None:
            positions = positions[due[positions] != _NEVER]
            if not len(positions):
                return
            positions = positions[np.argsort(due[positions], kind="stable")]
            ranks = due[positions]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
            for rank, start, end in zip(ranks[cuts].tolist(), cuts, [*cuts[1:], len(ranks)]):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(waiting, rank)
                index[rank].append(positions[start:end])

        file(np.arange(stop))
        while waiting:
            rank = heapq.heappop(waiting)
            found = index.pop(rank)
            left = np.unique(np.concatenate(found))
            left = left[due[left] == rank]
            if len(left) > 1:  # of pairs that share a token, the leftmost merges first
                chained = np.append(False, after[left[:-1]] == left[1:])
                if chained.any():
                    place = np.arange(len(left))
                    left = left[(place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0]
            if not len(left):
                continue
            right = after[left]
            beyond = after[right]
            token[left], token[right] = rank, -1
            after[left] = beyond
            before[beyond] = left
            before[stop] = stop
            due[right] = _NEVER
            touched = np.concatenate([left, before[left]])
            touched = touched[touched < stop]
            following = after[touched]
            due[touched] = np.where(following < stop, self._merge_ranks(token[touched], token[following]), _NEVER)
            file(touched)
        alive = token[:stop] >= 0
        cuts = [0, *(4 * np.cumsum(np.add.reduceat(alive, ends - sizes, dtype=np.int64))).tolist()]
        ids = token[:stop][alive].astype("<u4").tobytes()
        return [ids[start:end] for start, end in zip(cuts, cuts[1:])]

    def _learn(self, words: Iterable[str]) -> None:
        """Encode the words that are not known yet, all together."""
        merged: dict[str, bytes] = {}
        for word in words:
            if word not in self.words and word not in merged:
                raw = word.encode("utf-8", "replace")
                rank = self.ranks.get(raw)
                if rank is None:
                    merged[word] = raw
                else:
                    self.words[word] = rank.to_bytes(4, "little")
        if merged:
            self.words.update(zip(merged, self.replay(list(merged.values()))))

    def encode_block(self, texts: list[str], pattern: regex.Pattern) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers.

        The pattern never joins two stretches of text around a single blank
        that has no white space beside it, because such a blank belongs to
        what follows. So each distinct stretch is split into words once.
        Texts with other white space beside a blank are split as a whole.
        """
        if len(self.words) + len(self.stretches) > KEPT_WORDS:
            self.words, self.stretches = {}, {}
        parts = [text.split(" ") for text in texts]
        plain = [not (text.startswith(" ") or _BESIDE.search(text)) for text in texts]
        fresh = {part for own, ok in zip(parts, plain) if ok for part in own[1:]} - self.stretches.keys()
        split = {part: pattern.findall(" " + part) for part in fresh}
        rest = [pattern.findall(own[0] if ok else text) for text, own, ok in zip(texts, parts, plain)]
        self._learn(chain(chain.from_iterable(split.values()), chain.from_iterable(rest)))
        word, stretch = self.words.__getitem__, self.stretches.__getitem__
        self.stretches.update((part, b"".join(map(word, words))) for part, words in split.items())
        return [
            b"".join(chain(map(word, first), map(stretch, own[1:] if ok else ())))
            for first, own, ok in zip(rest, parts, plain)
        ]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def rank_file(path: str | None = None) -> bytes:
    """The multi-language rank file, from ``path`` or the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def encoded(
    documents: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode each whole text to token ids and decode the ids again.

    ``ranks`` is the content of a rank file (a fixed vocabulary of about a
    megabyte, so it is sent to every task). Returns ``id_col``, ``token_ids``
    (little-endian unsigned 32-bit integers) and ``decoded`` (bytes), one row
    per input row in any order, without a shuffle. A null text counts as
    empty and has no ids. Texts of any length are encoded whole. Rows that
    repeat, or have no id, each give their row; other columns are ignored.
    """
    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, words = BytePairs(ranks), regex.compile(pattern)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in text_blocks(texts, BLOCK_CHARS):
                ids = vocabulary.encode_block([text or "" for text in texts[start:end]], words)
                yield pa.record_batch(
                    [batch.column("id").slice(start, end - start), pa.array(ids, pa.binary()),
                     pa.array([vocabulary.decode(i) for i in ids], pa.binary())],
                    [id_col, "token_ids", "decoded"],
                )

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(encode, f"`{id_col}` {id_type}, token_ids binary, decoded binary")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document."""
    return encoded(spark.read.parquet(f"{sf_dir}/documents.parquet"), rank_file()).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
