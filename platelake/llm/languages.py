"""Language identification by cross-parsing against a sample of each language.

The text is cut into phrases, each the longest run of characters that occurs
somewhere in a language's sample. The language that needs the fewest phrases
explains the text best. A suffix automaton per language finds the longest
runs; its transitions are one table, so thousands of pieces of text are
parsed side by side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from platelake.llm.common import first_of_each, text_blocks

#: Characters of labelled text per language that the automata are built from.
SAMPLE_CHARS = 16_000
#: Characters that each sampled document adds at most, so that a sample has many authors.
SAMPLE_PER_DOCUMENT = 400
#: Characters of a text that are parsed one after another; pieces are parsed side by side and then joined.
PIECE = 256
BLOCK_CHARS = 2_000_000
UNKNOWN = "und"


def _letters(text: str) -> str:
    """The text in lower case, with everything that is no letter as single blanks."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


class Languages:
    """Automata of labelled samples; predicts the language of texts."""

    def __init__(self, samples: dict[str, str]):
        self.names = sorted(samples)
        used = sorted({ord(c) for text in samples.values() for c in text} | {32})
        #: Symbol 0 stands for all characters that no sample has.
        self.symbols = np.zeros(0x110000, np.uint16)
        self.symbols[used] = np.arange(1, len(used) + 1)
        upper = [(ord(c.upper()), ord(c)) for c in map(chr, used) if len(c.upper()) == 1]
        for big, small in upper:
            self.symbols[big] = self.symbols[small]
        self.blank = int(self.symbols[32])
        self.width = len(used) + 1
        self.tables = [self._automaton(samples[name]) for name in self.names]

    def _automaton(self, text: str) -> np.ndarray:
        """Next state for each state and symbol, times two, plus one if a new phrase begins."""
        links, lengths, moves, last = [-1], [0], [{}], 0
        for symbol in self.symbols[[ord(c) for c in text]].tolist():
            current = len(links)
            links.append(0)
            lengths.append(lengths[last] + 1)
            moves.append({})
            state = last
            while state >= 0 and symbol not in moves[state]:
                moves[state][symbol] = current
                state = links[state]
            if state >= 0:
                target = moves[state][symbol]
                if lengths[target] == lengths[state] + 1:
                    links[current] = target
                else:
                    copy = len(links)
                    links.append(links[target])
                    lengths.append(lengths[state] + 1)
                    moves.append(dict(moves[target]))
                    while state >= 0 and moves[state].get(symbol) == target:
                        moves[state][symbol] = copy
                        state = links[state]
                    links[target] = links[current] = copy
            last = current
        fresh = np.ones(self.width, np.int32)
        for symbol, state in moves[0].items():
            fresh[symbol] = 2 * state + 1
        table = np.tile(fresh, (len(links), 1))
        for state, next_states in enumerate(moves):
            if state and next_states:
                table[state, list(next_states)] = 2 * np.fromiter(next_states.values(), np.int32)
        return table.ravel()

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that each text needs in each language, and the characters parsed."""
        codes = [self._codes(text) for text in texts]
        pieces = np.array([-(-len(c) // PIECE) for c in codes])
        lanes = int(pieces.sum())
        counts = np.zeros((len(texts), len(self.names)), np.int64)
        sizes = np.array([len(c) for c in codes])
        if not lanes:
            return counts, sizes
        grid = np.zeros((lanes, PIECE), np.uint16)
        lengths = np.full(lanes, PIECE)
        first = np.concatenate([[0], np.cumsum(pieces)])
        for k, code in enumerate(codes):
            if len(code):
                grid[first[k] : first[k + 1]].ravel()[: len(code)] = code
                lengths[first[k + 1] - 1] = len(code) - (pieces[k] - 1) * PIECE
        order = np.argsort(-lengths, kind="stable")
        steps = np.ascontiguousarray(grid[order].T).astype(np.int32)
        active = np.searchsorted(-lengths[order], -np.arange(PIECE), "left")
        owner = np.repeat(np.arange(len(texts)), pieces)[order]
        last = lengths[order] - 1
        place = np.empty(lanes, np.int64)
        place[order] = np.arange(lanes)
        following = np.full(lanes, -1)
        inner = np.setdiff1d(np.arange(lanes), first)  # pieces that are not the first of their text
        following[place[inner - 1]] = place[inner]
        for language, table in enumerate(self.tables):
            states = np.zeros((PIECE, lanes), np.int32)
            state = np.zeros(lanes, np.int32)
            for step in range(PIECE):
                n = active[step]
                if not n:
                    break
                state[:n] = states[step, :n] = table.take((state[:n] >> 1) * self.width + steps[step, :n])
            self._carry_on(table, states, steps, last, following)
            counts[:, language] = np.bincount(owner, (states & 1).sum(0), len(texts))
        return counts, sizes

    def _carry_on(self, table: np.ndarray, states: np.ndarray, steps: np.ndarray, last: np.ndarray, following: np.ndarray) -> None:
        """Let phrases run on over the borders of pieces, which all began with a new phrase.

        A piece is parsed again from the state that the piece before ends in,
        until it meets its earlier states. A piece that never does so ends
        otherwise than before, and then the next one takes its turn.
        """
        ended = np.flatnonzero(following >= 0)
        while len(ended):
            pieces, at = following[ended], states[last[ended], ended]
            changed = []
            for step in range(PIECE):
                at = table.take((at >> 1) * self.width + steps[step, pieces])
                apart = at >> 1 != states[step, pieces] >> 1
                states[step, pieces] = at
                done = apart & (last[pieces] == step)
                changed.append(pieces[done])
                pieces, at = pieces[apart & ~done], at[apart & ~done]
                if not len(pieces):
                    break
            ended = np.concatenate(changed)
            ended = ended[following[ended] >= 0]

    def _codes(self, text: str) -> np.ndarray:
        """Symbols of the letters, with one blank for each run of other characters."""
        points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        codes = self.symbols[points]
        other = _OTHER[points]
        codes = np.where(other, self.blank, codes)
        return codes[~(other & np.append(True, other[:-1]))] if len(codes) else codes

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score, and phrases per character of each text."""
        counts, sizes = self.phrases([text or "" for text in texts])
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts))
        lettered = np.array([any(map(str.isalpha, text or "")) for text in texts])
        best = counts.argmin(1)
        least = counts.min(1)
        rest = np.partition(counts, 1, axis=1)[:, 1] if len(self.names) > 1 else sizes
        score = np.where(lettered, 1 - np.minimum(1, least / np.maximum(1, rest)), 0.0)
        return (
            [self.names[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), lettered.tolist())],
            score,
            np.where(lettered, np.maximum(0, least - 1) / np.maximum(1, sizes), 1.0),
        )


_OTHER = np.array([not chr(c).isalpha() for c in range(0x110000)])


def learn_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", chars: int = SAMPLE_CHARS
) -> Languages:
    """Build the automata from at most ``chars`` characters of each labelled language.

    The sample takes the beginnings of documents in the order of a hash, so it
    does not depend on how the table is stored. Equal beginnings take one
    place, so copies do not keep other texts out. Rows without text, letters
    or label teach nothing; without any labelled text there are no languages.
    """
    documents = -(-chars // SAMPLE_PER_DOCUMENT) * 2
    texts = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"),
        F.substring(F.col(text_col), 1, SAMPLE_PER_DOCUMENT).alias("text"),
    ).distinct()
    samples: dict[str, list[str]] = {}
    ranked = texts.withColumn("rank", F.xxhash64("text"))
    for row in first_of_each(ranked, "lang", ["rank", "text"], documents).orderBy("lang", "place").collect():
        samples.setdefault(row["lang"], []).append(_letters(row["text"]))
    joined = {lang: " ".join(filter(None, parts))[:chars] for lang, parts in samples.items()}
    return Languages({lang: text for lang, text in joined.items() if text})


def identified(
    documents: DataFrame, languages: Languages, text_col: str = "text", names: tuple[str, str, str] = (
        "lang_pred", "score", "phrase_rate")
) -> DataFrame:
    """Add the language of each whole text, how clear the choice was, and its phrase rate.

    The first added column is a learned language, or ``und`` for a null text
    and one without letters. The score, from 0 to 1, is the share of phrases
    that the best language saves over the second best. The phrase rate is the
    number of phrases a letter costs beyond the first phrase; text in none of
    the languages comes close to 1. Ties go to the language first in the
    alphabet. Added columns replace input columns of the same name; all
    others stay, one row per input row, without a shuffle.
    """
    kept = documents.select(*(f"`{c}`" for c in documents.columns if c not in names))

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col).to_pylist()
            for start, end in text_blocks(texts, BLOCK_CHARS):
                found = languages.predict(texts[start:end])
                yield pa.record_batch(
                    [*batch.slice(start, end - start).columns, *map(pa.array, found)], [*batch.schema.names, *names]
                )

    schema = StructType([*kept.schema.fields, StructField(names[0], StringType()),
                         StructField(names[1], DoubleType()), StructField(names[2], DoubleType())])
    return kept.mapInArrow(predict, schema)


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    languages = learn_languages(documents.where(~held_out))
    return identified(documents.select("doc_id", "text"), languages).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "phrase_rate"
    )
