"""Benchmark passages in documents, found exactly or with a few edits.

An item with an error budget of k edits is cut into k + 1 pieces: wherever a
document holds the item within its budget, at least one piece is there
unchanged. One scan for all pieces finds the places, and Myers' bit-parallel
edit distance settles each of them. An item too short for a budget must stand
there as whole words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Edits allowed per character of an item.
ERROR_RATE = 0.06
#: Words that an item needs before documents that hold it are left out.
LEAST_WORDS = 4
#: Characters of words that blanks or marks set apart; some scripts write words without a gap.
_GAPLESS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
_IN_WORD = regex.compile(rf"(?V1)[[\p{{L}}\p{{M}}\p{{N}}]--{_GAPLESS}]")
#: Words, where scripts without gaps count one for each letter.
_WORD = regex.compile(rf"(?V1){_GAPLESS}|[[\p{{L}}\p{{M}}\p{{N}}]--{_GAPLESS}]+")
#: Item text that one scan of the documents looks for; more items take more scans.
BLOCK_BYTES = 4_000_000


def normalised(text: str | None) -> str:
    """Lower case, with single blanks for white space."""
    return " ".join((text or "").lower().split())


def _whole_words(text: str, start: int, end: int) -> bool:
    """Whether neither end of the stretch lies inside a word."""
    return not any(0 < cut < len(text) and _IN_WORD.match(text[cut - 1]) and _IN_WORD.match(text[cut]) for cut in (start, end))


class Passages:
    """Items to look for, by their normalised texts."""

    def __init__(self, items: Iterable[str], error_rate: float = ERROR_RATE):
        self.items = sorted({item for item in items if item})
        self.budgets = [int(len(item) * error_rate) for item in self.items]
        self.masks: dict[str, dict[str, int]] = {}
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (item, budget) in enumerate(zip(self.items, self.budgets)):
            cuts = [len(item) * part // (budget + 1) for part in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                places.setdefault(item[start:end], []).append((k, start))
        self.scan = ahocorasick.Automaton()
        for piece, found in places.items():
            self.scan.add_word(piece, (len(piece), found))
        self.scan.make_automaton()

    def matches(self, text: str) -> list[tuple[str, int, int, int]]:
        """Item, edits, start and end of the best match of each item within its budget."""
        if not self.items:
            return []
        starts: dict[int, set[int]] = {}
        for last, (length, places) in self.scan.iter(text):
            for item, offset in places:
                starts.setdefault(item, set()).add(last + 1 - length - offset)
        found = []
        for k, at in sorted(starts.items()):
            item, budget, best = self.items[k], self.budgets[k], None
            if not budget:
                start = min((start for start in at if _whole_words(text, start, start + len(item))), default=None)
                if start is not None:
                    found.append((item, 0, start, start + len(item)))
                continue
            exact = min((start for start in at if text.startswith(item, max(start, 0))), default=None)
            if exact is not None:
                found.append((item, 0, max(exact, 0), max(exact, 0) + len(item)))
                continue
            for low, high in _ranges(sorted(at), len(item), budget):
                edits, end = self._distance(item, text[low:high])
                if edits <= budget and (best is None or edits < best[0]):
                    best = (edits, low + end)
            if best:
                edits, end = best
                # Backwards from the end, the same number of edits is reached where the match begins.
                before = text[max(0, end - len(item) - edits) : end][::-1]
                found.append((item, edits, end - self._distance(item[::-1], before, anchored=True)[1], end))
        return found

    def _distance(self, item: str, text: str, anchored: bool = False) -> tuple[int, int]:
        """Fewest edits between the item and any stretch of ``text``, or any beginning of it, and where that ends."""
        masks = self.masks.get(item)
        if masks is None:
            masks = self.masks[item] = {}
            for bit, char in enumerate(item):
                masks[char] = masks.get(char, 0) | 1 << bit
        full, top = (1 << len(item)) - 1, 1 << len(item) - 1
        more, less, edits = full, 0, len(item)
        best, end = edits, 0
        for place, char in enumerate(text, 1):
            same = masks.get(char, 0)
            down = same | less
            across = (((same & more) + more) ^ more) | same
            up, fall = less | full & ~(across | more), more & across
            edits += bool(up & top) - bool(fall & top)
            up, fall = (up << 1 | anchored) & full, fall << 1 & full
            more, less = fall | full & ~(down | up), up & down
            if edits < best:
                best, end = edits, place
        return best, end


def _ranges(starts: list[int], length: int, budget: int) -> Iterator[tuple[int, int]]:
    """Stretches of text that hold every match at or near the starts; close ones are one stretch."""
    low = high = None
    for start in starts:
        first, last = max(0, start - budget), start + length + budget
        if high is not None and first <= high - length:
            high = last
        else:
            if high is not None:
                yield low, high
            low, high = first, last
    if high is not None:
        yield low, high


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
    text_col: str = "text", error_rate: float = ERROR_RATE,
) -> DataFrame:
    """Find the benchmark items that occur anywhere in the documents.

    Case and the kind of white space do not count. An item matches a stretch
    of text within ``error_rate`` edits per character. Returns one row per
    document row and item found: ``doc_id``, ``item_id``, ``edits``, and
    ``match_start`` and ``match_end`` in the normalised text (the best
    match, the first of equal ones). Items too short for one edit match only
    as whole words. Null and empty texts match
    nothing. Items with equal texts each match; rows that repeat or have no id do too. Other columns are ignored.
    Documents are scanned where they lie, whole, without a shuffle. Items go
    out to the tasks in blocks of bounded size, each with a scan of its own.
    """
    source = documents.select(F.col(doc_id).alias("doc"), F.col(text_col).alias("text"))
    types = source.schema["doc"].dataType.simpleString(), benchmark.schema[item_id].dataType.simpleString()
    schema = f"`{doc_id}` {types[0]}, `{item_id}` {types[1]}, edits int, match_start int, match_end int"
    found = source.sparkSession.createDataFrame([], schema)
    for ids in _item_blocks(benchmark, item_id, text_col):
        found = found.union(source.mapInArrow(_matcher(ids, error_rate, found.columns), schema))
    return found


def without_benchmark(
    documents: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id",
    error_rate: float = ERROR_RATE, least_words: int = LEAST_WORDS,
) -> DataFrame:
    """Leave out every document row that holds a benchmark item, judged by its own text.

    Items of fewer than ``least_words`` words leave no document out: a common
    word is no leak. Null and empty texts are kept.
    """

    def clean(passages: Passages, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col)
            yield batch.filter(pa.array([not passages.matches(normalised(text.as_py())) for text in texts], pa.bool_()))

    for ids in _item_blocks(benchmark, item_id, text_col):
        items = [text for text in ids if len(_WORD.findall(text)) >= least_words]
        documents = documents.mapInArrow(lambda batches, items=items: clean(Passages(items, error_rate), batches), documents.schema)
    return documents


def _item_blocks(benchmark: DataFrame, item_id: str, text_col: str) -> Iterator[dict[str, list]]:
    """Item ids by normalised text, in blocks of bounded size."""
    items = benchmark.where(F.length(text_col) > 0).select(
        F.col(item_id).alias("item"), F.col(text_col).alias("text")
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        ids: dict[str, list] = {}
        for row in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect():
            if text := normalised(row["text"]):
                ids.setdefault(text, []).append(row["item"])
        yield ids


def _matcher(ids: dict[str, list], error_rate: float, names: list[str]):
    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(ids, error_rate)
        for batch in batches:
            rows, docs = [], []
            for k in range(batch.num_rows):
                for item, *place in passages.matches(normalised(batch.column("text")[k].as_py())):
                    rows += [(item_id, *place) for item_id in ids[item]]
                    docs += [k] * len(ids[item])
            if rows:
                item_ids, edits, starts, ends = zip(*rows)
                yield pa.record_batch(
                    [batch.column("doc").take(pa.array(docs)), pa.array(item_ids),
                     *(pa.array(column, pa.int32()) for column in (edits, starts, ends))], names,
                )

    return match


def leaked_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in the whole ``documents`` table, with its place."""
    return benchmark_matches(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
