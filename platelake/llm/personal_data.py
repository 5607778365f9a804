"""Personal data in texts: fixed patterns, and a trained character tagger that finds their variants.

Fixed patterns find e-mail and IP addresses, card and phone numbers in their
usual forms. The tagger learns from those finds and from rewritten variants
of them (a phone number without its plus, a card number with dots, an address
spelled "at" and "dot"), and adds what the patterns miss.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelake.llm.common import first_of_each, text_blocks
from platelake.llm.character_tagger import CharacterTagger, symbols

KINDS = ("email", "ip", "card", "phone")
#: Labelled windows of each kind that the tagger is trained on, and their length.
SAMPLE_WINDOWS, SAMPLE_CHARS = 400, 96
BLOCK_CHARS = 1_000_000

_WORD = "A-Za-z0-9._%+-"
#: A run that failed is not tried again from its middle, so long runs take linear time.
_EMAIL = re.compile(rf"(?<![{_WORD}])[{_WORD}]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_HERE = re.compile(rf"[{_WORD}]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_DIGIT = re.compile("[0-9]")
#: What the tagger may add as a phone number, if it has as many digits as one.
_PHONE = re.compile(
    r"(?:\+?[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-]{0,2}[0-9]{3}[ .-]?[0-9]{4}"  # area code, exchange and line
    r"|(?:\+|00)[1-9][0-9 ()./-]+[0-9]"  # any groups after a country code
    r"|0[1-9](?:([ .-])[0-9]{2})(?:\1[0-9]{2}){3}"  # pairs: 06 12 34 56 78
    r"|\(?0[1-9][0-9]{1,3}\)?[ /-]{1,3}[0-9]{2,8}(?:[ -][0-9]{2,5}){0,3}"  # area code with a zero: 030 1234567
    r"|[6-9][0-9]{2}([ -])(?:[0-9]{3}\2[0-9]{3}|[0-9]{2}\2[0-9]{2}\2[0-9]{2})"  # nine digits: 612 345 678, 612 34 56 78
    r"|[89][0-9]([ -])[0-9]{3}\3[0-9]{2}\3[0-9]{2}"  # 91 234 56 78
)
#: Ways to write phone numbers, with # for a digit.
_PHONE_FORMS = (
    "(###) ###-####", "###-###-####", "###.###.####", "### ### ####", "(###)###-####",
    "0# ## ## ## ##", "0#-##-##-##-##", "0## #######", "0###/#######", "### ### ###", "### ## ## ##",
)
Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    place = 0
    while text.find("@", place) >= 0:
        found = _EMAIL_HERE.match(text, place) or _EMAIL.search(text, place)
        if not found:
            return
        yield found.span()
        place = found.end()


def _valid(kind: str, text: str) -> bool:
    """Whether the digits of a find can be what its form says."""
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in re.findall("[0-9]+", text))
    if kind == "card":  # the Luhn sum doubles every second digit from the right
        return 12 <= len(digits) <= 19 and not sum(
            sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))
        ) % 10
    return kind != "phone" or 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Finds of the fixed patterns, by start and then in the order of kinds."""
    spans = [("email", *span) for span in _emails(text)]
    if _DIGIT.search(text):
        spans += [(kind, *m.span()) for kind, pattern in _PATTERNS.items() for m in pattern.finditer(text) if _valid(kind, m[0])]
    return sorted(spans, key=_order)


def _order(span: Span) -> tuple[int, int, int]:
    return span[1], KINDS.index(span[0]), span[2]


def _variant(kind: str, text: str, draw: random.Random) -> str:
    """Another way to write the same data."""
    if kind == "email":
        name, _, host = text.partition("@")
        at, dot = draw.choice([(" at ", " dot "), (" (at) ", " (dot) "), ("(at)", "."), (" [at] ", " [dot] "), (" @ ", ".")])
        return name + at + host.replace(".", dot)
    digits = re.sub("[^0-9]", "", text)
    if kind == "card":
        return draw.choice([".", " - ", "/", "_"]).join(re.findall(".{1,4}", digits))
    if kind == "phone":
        form = draw.choice(_PHONE_FORMS)
        tail = iter(digits[-form.count("#") :].rjust(form.count("#"), "0"))
        return re.sub("#", lambda _: next(tail), form)
    return text.replace(".", draw.choice([" . ", "[.]", "(.)"]))


def _window(left: str, middle: str, right: str, tag: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes and classes of one training window."""
    room = max(0, SAMPLE_CHARS - len(middle)) // 2
    left = left[len(left) - min(room, len(left)) :]
    codes = np.zeros(SAMPLE_CHARS, np.uint8)
    text = symbols(left + middle + right)[:SAMPLE_CHARS]
    codes[: len(text)] = text
    tags = np.zeros(SAMPLE_CHARS, np.uint8)
    tags[len(left) : len(left) + len(middle)] = tag
    return codes, tags


def _examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A window around each find of the patterns, and one window of ordinary text per document."""
    for batch in batches:
        rows = []
        for text in batch.column("text").to_pylist():
            if not text:
                continue
            spans = pattern_spans(text)
            for kind, start, end in spans:
                if end - start <= SAMPLE_CHARS // 2:
                    near = [s for s in spans if s[1] < end + SAMPLE_CHARS and s[2] > start - SAMPLE_CHARS and s[0:3] != (kind, start, end)]
                    low = max([start - SAMPLE_CHARS, 0, *(s[2] for s in near if s[2] <= start)])
                    high = min([end + SAMPLE_CHARS, *(s[1] for s in near if s[1] >= end)])
                    rows.append((kind, text[low:start], text[start:end], text[end:high]))
            middle = len(text) // 2
            if not any(s[1] < middle + SAMPLE_CHARS and s[2] > middle for s in spans):
                rows.append(("text", text[middle : middle + SAMPLE_CHARS], "", ""))
        if rows:
            yield pa.record_batch([pa.array(column, pa.string()) for column in zip(*rows)], ["kind", "before", "found", "after"])


def learn_tagger(documents: DataFrame, text_col: str = "text", windows: int = SAMPLE_WINDOWS) -> CharacterTagger | None:
    """Train the tagger on at most ``windows`` labelled windows per kind, and as many again without any find.

    Windows are taken in the order of a hash, from all documents; equal ones
    take one place, so copies do not keep other examples out. A kind that the
    documents do not hold is not learned; without any find there is no tagger,
    and the patterns work alone. A find longer than half a window
    (``SAMPLE_CHARS``) leaves no room for the text around it and teaches
    nothing.
    """
    found = documents.select(F.col(text_col).alias("text")).mapInArrow(
        _examples, "kind string, before string, found string, after string"
    ).distinct()
    # Ordinary text has as many groups as there are kinds.
    group = F.when(F.col("kind") == "text", F.pmod("rank", F.lit(len(KINDS))).cast("string")).otherwise(F.col("kind"))
    ranked = found.withColumn("rank", F.xxhash64("before", "found", "after")).withColumn("group", group)
    rows = first_of_each(ranked, "group", ["rank", "before", "found", "after"], windows).orderBy("group", "place").collect()
    if not any(row["kind"] != "text" for row in rows):
        return None
    draw = random.Random(5)
    pairs = []
    for row in rows:
        tag = KINDS.index(row["kind"]) + 1 if row["kind"] != "text" else 0
        pairs.append(_window(row["before"], row["found"], row["after"], tag))
        if not tag:  # dates, times and amounts are ordinary text
            year, month, day = draw.randint(1950, 2030), f"{draw.randint(1, 12):02}", f"{draw.randint(1, 28):02}"
            date = draw.choice([f"{year}-{month}-{day}", f"{day}.{month}.{year}", f"{day}/{month}/{year}"])
            amount = draw.choice(["{},{:03}.{}", "{}.{:03},{}", "{} {:03},{}"]).format(draw.randint(1, 999), draw.randint(0, 999), draw.randint(0, 99))
            numbers = f" {date} {draw.randint(0, 23)}:{draw.randint(0, 59):02} {amount} "
            pairs.append(_window(row["before"][:30], numbers, row["before"][30:], 0))
        else:
            for _ in range(2):
                pairs.append(_window(row["before"], _variant(row["kind"], row["found"], draw), row["after"], tag))
    tagger = CharacterTagger(len(KINDS) + 1)
    tagger.train(*map(np.array, zip(*pairs)))
    return tagger


def _added_spans(text: str, tags: np.ndarray, known: list[Span]) -> list[Span]:
    """Tagged stretches that are valid for their kind and touch no known span."""
    cuts = np.flatnonzero(np.diff(np.concatenate([[0], tags, [0]])))
    added = []
    for start, end in zip(cuts.tolist(), cuts[1:].tolist()):
        if not tags[start]:
            continue
        kind = KINDS[tags[start] - 1]
        piece = text[start:end]
        start, end = start + len(piece) - len(piece.lstrip()), end - len(piece) + len(piece.rstrip())
        if end > start and _plausible(kind, text, start, end) and not any(s[1] < end and start < s[2] for s in known):
            added.append((kind, start, end))
    return added


def _plausible(kind: str, text: str, start: int, end: int) -> bool:
    """Whether a tagged stretch is complete and has the parts its kind needs."""
    piece = text[start:end]
    if text[max(0, start - 1) : start].isalnum() or text[end : end + 1].isalnum():
        return False
    if kind == "email":
        return bool(re.fullmatch(r"\S+\s*(@|\W?at\W?)\s*\S+(\s*(\.|\W?dot\W?)\s*[A-Za-z0-9-]+)+", piece))
    if kind == "phone":
        return bool(_PHONE.fullmatch(piece)) and _valid(kind, piece)
    groups = re.findall("[0-9]+", piece)
    return _valid(kind, piece) and not re.search("[A-Za-z]", piece) and (len(groups) == 4 if kind == "ip" else len(groups) > 1)


def all_spans(texts: list[str], tagger: CharacterTagger | None) -> list[tuple[list[Span], list[Span]]]:
    """Pattern finds, and those together with the tagger's, of each text."""
    tags = tagger.tag(texts) if tagger else [None] * len(texts)
    result = []
    for text, own in zip(texts, tags):
        base = pattern_spans(text)
        added = _added_spans(text, own, base) if own is not None and own.any() else []
        result.append((base, sorted(base + added, key=_order) if added else base))
    return result


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _as_column(spans: list[list[Span]]) -> pa.Array:
    return pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in own] for own in spans], _SPANS)


def personal_spans(
    documents: DataFrame, tagger: CharacterTagger | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find personal data in each whole text.

    Returns ``id_col``, ``base`` (finds of the fixed patterns) and ``spans``
    (those and the tagger's), as arrays of kind, start and end in code
    points, end exclusive, by start and kind. One row per input row, without
    a shuffle. A null or empty text has no spans; rows that repeat or have no
    id give their rows; other columns are ignored.
    """
    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spans = "array<struct<kind:string,start:int,end:int>>"

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for start, end in text_blocks(texts, BLOCK_CHARS):
                base, every = zip(*all_spans(texts[start:end], tagger))
                yield pa.record_batch(
                    [batch.column("id").slice(start, end - start), _as_column(base), _as_column(every)],
                    [id_col, "base", "spans"],
                )

    return source.mapInArrow(find, f"`{id_col}` {source.schema['id'].dataType.simpleString()}, base {spans}, spans {spans}")


def masked(documents: DataFrame, tagger: CharacterTagger | None, text_col: str = "text") -> DataFrame:
    """Replace personal data in the texts by its kind in angle brackets; all else stays.

    Where finds overlap, the first one covers the others. Null texts stay null.
    """

    def mask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col).to_pylist()
            for start, end in text_blocks(texts, BLOCK_CHARS):
                part = texts[start:end]
                found = all_spans([text or "" for text in part], tagger)
                clean = [text if text is None else _mask(text, spans) for text, (_, spans) in zip(part, found)]
                rows = batch.slice(start, end - start)
                place = batch.schema.names.index(text_col)
                yield rows.set_column(place, batch.schema.field(place), pa.array(clean, batch.schema.field(place).type))

    return documents.mapInArrow(mask, documents.schema)


def _mask(text: str, spans: list[Span]) -> str:
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, a digest of the pattern finds, and all spans of every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = personal_spans(documents, learn_tagger(documents))

    def joined(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans")
    )
