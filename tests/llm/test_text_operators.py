import random

import numpy as np
import regex
import tiktoken

from platelake.llm import personal_data as pii
from platelake.llm.byte_pairs import SPLIT_PATTERN, BytePairs, encoded, rank_file
from platelake.llm.character_tagger import SYMBOLS, CharacterTagger, symbols
from platelake.llm.decontamination import Passages, benchmark_matches, without_benchmark
from platelake.llm.languages import Languages, identified, learn_languages

ODD_TEXTS = [None, "", " ", "a" * 30_000, "ab " * 9_000, "\n\n  x \r\n", "naïve 日本 🎉 it's 1234", "ab " * 9_000]


def test_token_ids_equal_those_of_the_tokenizer_library(documents):
    draw = random.Random(2)
    texts = ODD_TEXTS + ["".join(draw.choice("aabcdeinorst ,.'!01é日\n") for _ in range(200)) for _ in range(300)]
    ranks = rank_file()
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=BytePairs.read(ranks), special_tokens={})
    found = {r["doc_id"]: r for r in encoded(documents(enumerate(texts)), ranks).collect()}
    for k, text in enumerate(texts):
        assert np.frombuffer(found[k]["token_ids"], "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(found[k]["decoded"]).decode() == (text or "")
    assert encoded(documents([]), ranks).count() == 0


def test_words_are_encoded_alike_after_the_kept_words_are_dropped(monkeypatch):
    monkeypatch.setattr("platelake.llm.byte_pairs.KEPT_WORDS", 3)
    pairs, words = BytePairs(rank_file()), regex.compile(SPLIT_PATTERN)
    first = pairs.encode_block(["some words to encode", "and more of them"], words)
    assert pairs.encode_block(["some words to encode", "and more of them"], words) == first


LANGUAGES = {"aa": "lorem ipsum dolor sit amet consectetur ", "bb": "szczur grzmot chrząszcz brzmi trzcinie "}


def test_languages_are_told_apart(documents):
    learned = Languages({name: text * 5 for name, text in LANGUAGES.items()})
    rows = list(enumerate([*LANGUAGES.values(), None, "", "12 !!", "AMET! Dolor?", "日本語" * 100, "lorem sit " * 5_000]))
    found = {r["doc_id"]: r for r in identified(documents(rows), learned).collect()}
    assert [found[k]["lang_pred"] for k in range(6)] == ["aa", "bb", "und", "und", "und", "aa"]
    assert found[7]["lang_pred"] == "aa" and found[6]["phrase_rate"] > 0.9 > 0.5 > found[0]["phrase_rate"]
    assert all(0 <= r["score"] <= 1 for r in found.values())


def _phrases(text, sample):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


def test_phrases_are_the_longest_that_the_sample_holds():
    draw = random.Random(1)
    sample = "".join(draw.choice("abcd ") for _ in range(500)).strip()
    sample = " ".join(sample.split())
    texts = [" ".join("".join(draw.choice("abcde ") for _ in range(draw.choice([200, 1_500]))).split()) for _ in range(30)]
    texts += [sample * 8, sample[3:] + "e" + sample[:300], "abcd" * 64, sample[:256], ""]
    counts, _ = Languages({"x": sample}).phrases(texts)
    assert counts[:, 0].tolist() == [_phrases(text, sample) for text in texts]


def test_languages_are_learned_from_labelled_text_only(spark):
    rows = [("aa", LANGUAGES["aa"]), ("bb", LANGUAGES["bb"]), (None, "x y"), ("cc", None), ("dd", "123")]
    assert learn_languages(spark.createDataFrame(rows, "lang string, text string")).names == ["aa", "bb"]
    nothing = learn_languages(spark.createDataFrame([], "lang string, text string"))
    assert nothing.predict(["text", None])[0] == ["und", "und"]


def test_a_text_with_many_copies_takes_one_place_in_the_sample(spark):
    draw = random.Random(4)
    texts = ["".join(draw.choice("abcdefgh") for _ in range(100)) for _ in range(20)]
    rows = [("aa", text) for text in texts for _ in range(100)]
    counts, _ = learn_languages(spark.createDataFrame(rows, "lang string, text string")).phrases(texts)
    assert counts[:, 0].tolist() == [1] * len(texts)


ITEM = "The quick brown fox jumps over the lazy dog while seven wizards brew a potion at dawn."


def test_benchmark_items_are_found_with_few_edits(spark, documents):
    benchmark = spark.createDataFrame([(1, ITEM), (2, ITEM.upper()), (3, "short"), (4, None), (None, "z" * 50)], "item_id long, text string")
    rows = [
        (1, f"before {ITEM} after"), (2, ITEM.replace("quick", "quack").replace(" at ", "  AT\n")), (3, ITEM.replace("seven wizards", "nobody")),
        (4, None), (5, ""), (6, "clean words " * 20_000), (7, "short"), (None, ITEM), (1, ITEM), (8, "z" * 50),
    ]
    found = sorted(map(tuple, benchmark_matches(documents(rows), benchmark).select("doc_id", "item_id", "edits").collect()), key=str)
    assert found == sorted([(d, i, e) for d, e in ((1, 0), (1, 0), (2, 1), (None, 0)) for i in (1, 2)] + [(7, 3, 0), (8, None, 0)], key=str)
    assert sorted(r["doc_id"] for r in without_benchmark(documents(rows), benchmark).collect()) == [3, 4, 5, 6, 7, 8]
    assert benchmark_matches(documents([]), benchmark).count() == 0
    assert without_benchmark(documents(rows), benchmark.where("false")).count() == len(rows)


def test_short_items_are_found_unchanged_and_as_whole_words():
    passages = Passages(["who wrote faust?", "cat", "誰が書いた"])
    texts = ["quiz: who wrote faust? goethe", "who wrote faus?", "concatenate cats, (cat)", "cats", "これは誰が書いたの"]
    assert [passages.matches(text) for text in texts] == [
        [("who wrote faust?", 0, 6, 22)], [], [("cat", 0, 19, 22)], [], [("誰が書いた", 0, 3, 8)],
    ]


def _edits(item, text):
    """Fewest edits between the item and any part of the text, cell by cell."""
    row = list(range(len(item) + 1))
    best = row[-1]
    for char in text:
        new = [0]
        for k, own in enumerate(item, 1):
            new.append(min(row[k] + 1, new[-1] + 1, row[k - 1] + (own != char)))
        row, best = new, min(best, new[-1])
    return best


def _whole_edits(item, text):
    """Fewest edits between the item and the whole text."""
    row = list(range(len(item) + 1))
    for place, char in enumerate(text, 1):
        new = [place]
        for k, own in enumerate(item, 1):
            new.append(min(row[k] + 1, new[-1] + 1, row[k - 1] + (own != char)))
        row = new
    return row[-1]


def test_matches_equal_those_of_the_plain_edit_distance():
    draw = random.Random(3)
    items = ["".join(draw.choice("abc ") for _ in range(60)) for _ in range(4)]
    passages = Passages(items, 0.1)
    for _ in range(60):
        text = list("".join(draw.choice("abc ") for _ in range(40)) + draw.choice(items) + "cab")
        for _ in range(draw.randrange(10)):
            text[draw.randrange(len(text))] = draw.choice(["", "x", "ab"])
        text = "".join(text)
        expected = {(item, edits) for item in items if (edits := _edits(item, text)) <= 6}
        found = passages.matches(text)
        assert {match[:2] for match in found} == expected
        assert all(_whole_edits(item, text[start:end]) == edits for item, edits, start, end in found)


def test_edited_matches_begin_where_the_item_does():
    item = "a benchmark question made up for this test"
    places = lambda text: [match[1:] for match in Passages([item]).matches(text)]
    assert places(f"xyz {item.replace('question', 'qestion')} end") == [(1, 4, 3 + len(item))]
    assert places(f"xyz {item.replace('made', 'maadee')} end") == [(2, 4, 6 + len(item))]
    assert places(item[2:]) == [(2, 0, len(item) - 2)]


# Addresses and numbers below are made up for the tests.
def test_patterns_find_valid_data_and_leave_the_rest():
    text = "a.b@mail.example.com 10.0.0.1 300.1.1.1, 4111 1111 1111 1111, 4111111111111112 +1 (202) 555-0143 +12 34"
    assert [(kind, text[start:end]) for kind, start, end in pii.pattern_spans(text)] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0143"),
    ]
    assert pii.pattern_spans("x@y.zz_b@c.dd") == [("email", 0, 6), ("email", 6, 13)]
    assert pii.pattern_spans("a" * 200_000 + "@ " + "1" * 200_000 + "." * 1000) == []


def test_patterns_equal_their_plain_forms():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    draw = random.Random(8)
    for size in (30, 60, 400) * 300:
        text = "".join(draw.choice("0123456789.@-+ _ab1234é٣") for _ in range(size))
        found = [(kind, *m.span()) for kind, pattern in plain.items() for m in regex.finditer(pattern, text) if pii._valid(kind, m[0])]
        assert pii.pattern_spans(text) == sorted(found, key=lambda s: (s[1], pii.KINDS.index(s[0])))


def test_the_tagger_adds_variants_and_keeps_pattern_finds(documents):
    draw = random.Random(9)
    words = lambda: " ".join("".join(draw.choice("etaoinshr") for _ in range(5)) for _ in range(12))
    number = lambda size: "".join(str(draw.randrange(10)) for _ in range(size))
    rows = [(k, f"{words()} +1 ({number(3)}) {number(3)}-{number(4)} {words()} u{number(2)}@m{number(1)}.example.com {words()}") for k in range(150)]
    tagger = pii.learn_tagger(documents(rows))
    variant = "please call (202) 555-0143 before noon"
    texts = [variant, None, "", "on 2024-01-02 12:30 we met", f"{words()} a@b.example.com " * 300, variant]
    found = pii.personal_spans(documents(enumerate(texts)), tagger).orderBy("doc_id").collect()
    assert [tuple(s) for s in found[0]["spans"]] == [("phone", 12, 26)] == [tuple(s) for s in found[5]["spans"]] and not found[0]["base"]
    assert found[1]["spans"] == found[2]["spans"] == found[3]["spans"] == []
    assert len(found[4]["base"]) == 300 and set(map(tuple, found[4]["base"])) <= set(map(tuple, found[4]["spans"]))
    clean = pii.masked(documents(enumerate(texts)), tagger).orderBy("doc_id").collect()
    assert clean[0]["text"] == "please call <phone> before noon" and clean[1]["text"] is None and clean[0]["node"] == "clash"


def test_phone_numbers_of_other_countries_are_told_from_dates_and_amounts():
    numbers = ["06 12 34 56 78", "06.12.34.56.78", "030 1234567", "(089) 123 456", "0171/1234567", "612 345 678", "612 34 56 78",
               "91 234 56 78", "0033 6 12 34 56 78", "(202) 555-0143", "+1 202 555 0143"]
    others = ["01.02.2024 12", "2024-01-02 12", "01.02.24 12.30", "01 02 2024 10 20", "123 456 789", "1.234.567.890", "612.345.678",
              "1999 2000 2001", "10 11 12 13 14", "978-3-16-148410-0", "030 1234", "0049 1234567890123456"]
    assert [text for text in numbers + others if pii._plausible("phone", text, 0, len(text))] == numbers


def test_copies_of_a_find_train_the_tagger_once(documents, monkeypatch):
    learned, window = set(), pii._window
    monkeypatch.setattr(pii, "_window", lambda left, middle, right, tag: learned.add(middle) or window(left, middle, right, tag))
    numbers = {f"+1 (202) 555-010{k}" for k in range(5)}
    pii.learn_tagger(documents([(k, f"call {number} today") for number in numbers for k in range(20)]), windows=5)
    assert numbers <= learned


def _best_path(emissions, moves):
    """Best classes of a whole text, with ordinary text before and after it."""
    score, came = moves[0] + emissions[0], []
    for own in emissions[1:]:
        options = score[:, None] + moves
        came.append(options.argmax(0))
        score = options.max(0) + own
    path = [int((score + moves[:, 0]).argmax())]
    for origin in reversed(came):
        path.append(int(origin[path[-1]]))
    return path[::-1]


def test_tags_are_the_best_path_through_the_whole_text(monkeypatch):
    monkeypatch.setattr("platelake.llm.character_tagger.LANES", 3)
    draw = np.random.default_rng(6)
    tagger = CharacterTagger(3)
    by_code = np.zeros((SYMBOLS, 3), np.float32)
    by_code[symbols("abcde")] = [[3, 0, 0], [0, 1, 0.9], [0, 0.9, 1], [0, 4, 0], [0, 0, 4]]
    tagger.weights["moves"] = np.array([[2, -6, -7], [-5, 2, -9], [-6, -9, 2]], np.float32)
    monkeypatch.setattr(tagger, "_run", lambda codes: (by_code[codes].transpose(0, 2, 1).copy(), None))
    texts = ["", "a", "a" * 2_000]
    for size in (500, 512, 1_024, 1_700, 3_000) * 6:
        runs = (draw.choice(list("aabc")) * int(draw.integers(1, 150)) + draw.choice(list("bcde")) for _ in range(size))
        texts.append("".join(next(runs) for _ in range(size // 20))[:size])
    for text, found in zip(texts, tagger.tag(texts)):
        assert found.tolist() == (_best_path(by_code[symbols(text)], tagger.weights["moves"]) if text else [])


def test_without_finds_there_is_no_tagger(documents):
    assert pii.learn_tagger(documents([(1, "plain words"), (2, None)])) is None
    assert pii.personal_spans(documents([(1, "a@b.cc")]), None).first()["spans"][0]["end"] == 6
    assert pii.learn_tagger(documents([])) is None
