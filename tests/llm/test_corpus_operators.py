"""Corpus operators against brute force and the tokenizer libraries, on small made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from crashlens.llm import benchmark_overlap, exact_duplicates, language_id, lexicon, near_duplicates, packing, personal_data
from crashlens.llm import quality_rules, repeated_passages, token_counts, url_filter
from crashlens.llm.bpe import PieceEncoder
from pyspark.sql import functions as F

ODD_TEXTS = [
    None, "", " ", "\n\n", "  a  b", "a   b \n\n  c\n", "it's  don't I'LL", "x<|endoftext|> y", "trail ", "\n x",
    "é ß İ Σ ΑΣ.", "a" * 3000, "1234 5678", "日本語 テスト", "\x00nul a\x00b", "ab" * 100 + " aaaa", "▁x ▁▁y",
]
SCHEMA = "doc_id long, text string, kept string, id int"  # with columns that operators use themselves


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    chance = random.Random(5)
    words = ["".join(chance.choice("abcdeé") for _ in range(chance.randint(1, 9))) for _ in range(60)]
    made = [" ".join(chance.choice(words) for _ in range(chance.randint(0, 60))) for _ in range(80)]
    return ODD_TEXTS + made + made[:15] + [t + " end" for t in made[:10]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, None, k) for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library(name, texts):
    library = tokenizers.Tokenizer.from_file(vocabulary(name))
    with open(vocabulary(name), "rb") as file:
        own = PieceEncoder(file.read())
    plain = [t or "" for t in texts]
    for text, ids in zip(plain, own.encode(plain)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, text
        if name.startswith("byte"):
            assert own.decode(ids) == text


def test_lexicon_encodes_and_decodes_every_text(docs, empty, texts):
    library = tokenizers.Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    rows = lexicon.encode_and_decode(docs, vocabulary("byte_bpe_50k.json"), lexicon_size=40).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row.decoded == text
    assert len(rows) == len(texts)
    assert lexicon.encoding_digests(empty, vocabulary("byte_bpe_50k.json")).count() == 0


def test_token_counts_of_texts_and_prefixes(docs, empty, texts):
    model = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = token_counts.count_tokens(docs, model).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {k: len(library.encode(t or "")) for k, t in enumerate(texts)}
    with open(model, "rb") as file:
        counter = token_counts.PrefixCounter(file.read())
    for text in [t for t in texts if t and len(t) < 60]:
        assert counter.prefix_counts(text).tolist() == [len(library.encode(text[:n])) for n in range(len(text) + 1)]
    for row in token_counts.fit_to_budget(docs, model, 5).collect():
        text = texts[row.doc_id] or ""
        assert len(library.encode(text[: row.n_chars])) <= 5
    assert token_counts.count_tokens(empty, model).count() == 0


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_passages_equal_brute_force(docs, empty, texts, keep_first):
    length = 20
    data = {k: (t or "").encode() for k, t in enumerate(texts)}
    places = defaultdict(list)
    for k, text in data.items():
        for at in range(len(text) - length + 1):
            places[text[at : at + length]].append((k, at))
    covered = {k: np.zeros(len(text), dtype=bool) for k, text in data.items()}
    for found in places.values():
        for k, at in found[1:] if keep_first else found if len(found) > 1 else []:
            covered[k][at : at + length] = True
    rows = repeated_passages.remove_repeated(docs, length, keep_first).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert bytes(row.kept) == np.frombuffer(data[row.doc_id], np.uint8)[~covered[row.doc_id]].tobytes()
    assert repeated_passages.remove_repeated(empty, length, keep_first).count() == 0


def test_passages_are_found_anywhere_in_very_long_texts(spark):
    chance = np.random.default_rng(3)
    letters = lambda n: bytes(chance.integers(97, 123, n, dtype=np.uint8)).decode()
    passage, other, parts = letters(700), letters(300), [letters(999_600), letters(1_500_000), letters(1_200), letters(90)]
    # The passage lies across the end of a piece, the other one begins in the next piece.
    texts = [parts[0] + passage + other + parts[1], parts[2] + other[:250] + parts[3], passage[100:], parts[3] + passage[:199]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: bytes(r.kept).decode() for r in repeated_passages.remove_repeated(docs, 200, keep_first=False).collect()}
    assert left == {0: parts[0] + passage[:100] + other[250:] + parts[1], 1: parts[2] + parts[3], 2: "", 3: texts[3]}


def test_first_suffix_of_each_kind_is_held_on_to():
    suffixes = lambda *rows: repeated_passages.Suffixes(
        *(np.array(c, t) for c, t in zip(zip(*rows), repeated_passages.SUFFIX_TYPES))
    )
    held = [suffixes((5, 1, 2, 0), (5, 1, 1, 7)), suffixes((5, 2, 0, 0), (4, 1, 9, 3))]  # one pair differs in the second hash
    kept, spans = repeated_passages._settled(held, 10, keep_first=True)
    assert sorted(zip(*(c.tolist() for c in kept))) == [(4, 1, 9, 3), (5, 1, 1, 7), (5, 2, 0, 0)]
    assert spans.to_pylist() == [{"id": 2, "start": 0, "end": 10}]


@pytest.mark.parametrize("shared", [None, 3])
def test_passages_are_cut_only_from_the_text_they_repeat_in(spark, shared):
    passage, unique = "0123456789abcdefghijklmnop", "every letter of this text stands here once and for all"
    rows = [(shared, passage), (shared, unique), (5, passage + "!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = repeated_passages.remove_repeated(docs, 20, keep_first=False).collect()
    assert sorted((str(r.doc_id), bytes(r.kept).decode()) for r in left) == sorted(
        [(str(shared), ""), (str(shared), unique), ("5", "!")]
    )


def test_near_duplicate_groups_equal_brute_force(docs, empty, texts):
    prints = np.array([near_duplicates.fingerprint(t or "", 4) for t in texts]).view(np.uint64)
    group = list(range(len(texts)))
    for _ in texts:
        now = [min(group[j] for j in np.flatnonzero(np.bitwise_count(prints ^ p) <= 4)) for p in prints]
        if now == group:
            break
        group = now
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))
    assert near_duplicates.keep_first(docs).count() == len(set(group))
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_first_of_each_group_stays_where_ids_repeat(spark):
    words = lambda k: " ".join(f"w{k}x{n}" for n in range(40))
    rows = [(None, words(1)), (None, words(2)), (None, words(2)), (7, words(3)), (7, words(4)), (7, words(4)), (8, words(4))]
    kept = near_duplicates.keep_first(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(None, words(1)), (None, words(2)), (7, words(3)), (7, words(4))], key=str
    )


def test_large_buckets_are_compared_in_blocks(monkeypatch, spark):
    monkeypatch.setattr(near_duplicates, "BLOCK", 100)
    chance = np.random.default_rng(1)
    values = np.unique(np.cumsum(1 << chance.integers(0, 12, 900)))
    keys = spark.createDataFrame([(0, 0, int(v)) for v in values], "part int, key long, fingerprint long")
    links = near_duplicates.verified_links(keys, 1)
    own = {r.node: r.component for r in near_duplicates.connected_components(links).collect()}
    for k, value in enumerate(values):
        for near in values[:k][np.bitwise_count(values[:k] ^ value) <= 1]:
            assert own[int(value)] == own[int(near)]


@pytest.mark.parametrize("copies", [1, 100])  # below and above the size from which cells are walked
def test_links_count_the_highest_bit_as_one(copies):
    chance = np.random.default_rng(2)
    values = chance.integers(0, 1 << 62, copies)
    prints = np.concatenate((values, values ^ np.int64(-(1 << 63)), ~values))
    a, b = near_duplicates.links_in_cells(np.zeros(len(prints), dtype=np.int64), prints, 1)
    assert {frozenset(p) for p in zip(a.tolist(), b.tolist())} == {
        frozenset((v, w)) for v in prints.tolist() for w in prints.tolist() if ((v ^ w) & (1 << 64) - 1).bit_count() == 1
    }


def test_exact_duplicates(spark, docs, empty, texts):
    groups = defaultdict(list)
    for k, text in enumerate(texts):
        groups[re.sub(r"[ \t\n\v\f\r]", "", text or "")].append((-len(text or ""), k))
    expected = {k: (min(g)[1], len(g)) for g in groups.values() for _, k in g}
    rows = exact_duplicates.find_duplicates(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == expected
    repeated = docs.union(docs).union(spark.createDataFrame([(None, "only here", None, 1)] * 2, SCHEMA))
    kept = exact_duplicates.drop_duplicates(repeated)
    assert kept.columns == docs.columns and kept.count() == len(groups) + 1
    assert exact_duplicates.find_duplicates(empty).count() == 0


def test_directory_splits_overfull_buckets(spark):
    entries = spark.range(2000).select(F.xxhash64("id").alias("key"))
    cells = exact_duplicates.directory(entries, bucket_entries=300)
    sizes = entries.withColumn("cell", F.expr("shiftrightunsigned(key, 52)")).join(cells, "cell")
    buckets = sizes.groupBy("depth", "bucket").count().collect()
    assert sum(b["count"] for b in buckets) == 2000 and max(b["count"] for b in buckets) <= 300


def test_packing_places_every_token_once(docs, empty):
    size = 50
    pieces = packing.tokenised_pieces(docs, vocabulary("word_bpe_49k.json"), size, end_id=0)
    rows = packing.pack(packing.with_checksums(pieces), size).collect()
    assert {(r.doc_id, r.piece) for r in rows} == {(r.doc_id, r.piece) for r in pieces.collect()}
    filled = defaultdict(list)
    for row in rows:
        filled[row.sequence_id].append((row.offset, row.length))
    for places in filled.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= size
    assert len(filled) <= 1.1 * sum(r.length for r in rows) / size + 1
    assert packing.pack(packing.with_checksums(packing.tokenised_pieces(empty, vocabulary("word_bpe_49k.json"), 9, 0)), 9).count() == 0


@pytest.mark.parametrize(
    "text, kind, found",
    [  # made-up identifiers
        ("mail jo.doe (at) example [dot] com now", "email", "jo.doe (at) example [dot] com"),
        ("write jo dot doe at example dot org today", "email", "jo dot doe at example dot org"),
        ("write jane.doe at example.com today", "email", "jane.doe at example.com"),
        ("write jane dot doe at example.com today", "email", "jane dot doe at example.com"),
        ("write jane_7 AT mail.example.com.", "email", "jane_7 AT mail.example.com"),
        ("write jane.doe at example [dot] com today", "email", "jane.doe at example [dot] com"),
        ("call plus one five five five two three four nine eight now", "phone", "plus one five five five two three four nine eight"),
        ("pay ４１１１ 1111 1111 1111", "card", "４１１１ 1111 1111 1111"),
        ("jо@exаmple.com", "email", "jо@exаmple.com"),
        ("host 10.0.0.255", "ip", "10.0.0.255"),
        ("host 10 dot 0 dot 0 dot 255", "ip", "10 dot 0 dot 0 dot 255"),
        ("call +1 five five five 0 1 2 3 four five six now", "phone", "+1 five five five 0 1 2 3 four five six"),
        ("call +1 555 O12 3456", "phone", "+1 555 O12 3456"),
        ("mail jane@𝐞xample.com now", "email", "jane@𝐞xample.com"),
        ("mail jαne@exαmple.com now", "email", "jαne@exαmple.com"),
        ("pay 4111 one one one one 1111 1111 today", "card", "4111 one one one one 1111 1111"),
    ],
)
def test_disguised_personal_data_is_found_in_place(text, kind, found):
    assert [(k, text[a:b]) for k, a, b in personal_data.all_spans(text)[1]] == [(kind, found)]


@pytest.mark.parametrize(
    "text, left",
    [  # made-up addresses, each partly disguised: the part as written is one by itself
        ("to jоhn.smith@example.com now", "to [EMAIL] now"),
        ("to jane dot doe@example.com now", "to [EMAIL] now"),
        ("to josé.doe@example.com now", "to [EMAIL] now"),
        ("to doe@example.com now", "to [EMAIL] now"),
    ],
)
def test_partly_disguised_addresses_are_replaced_whole(text, left):
    assert personal_data.redacted(text) == left


def test_plain_personal_data_equals_its_patterns():
    # Made-up strings of the characters that identifiers are made of.
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    valid = {
        "email": lambda found: True,
        "ip": lambda found: all(int(part) <= 255 for part in found.split(".")),
        "card": lambda found: 16 <= len(re.sub("[ -]", "", found)) <= 19 and personal_data.luhn(re.sub("[ -]", "", found)),
        "phone": lambda found: 8 <= len(re.sub("[^0-9]", "", found)) <= 15,
    }
    chance = random.Random(11)
    for alphabet in ("a1.@@-_ ", "0123456789.. ", "0123456789012345678 -", "0123456789+ ().-", "é１1+@.a "):
        for _ in range(400):
            text = "".join(chance.choices(alphabet, k=chance.randint(0, 60)))
            expected = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if valid[k](m[0])]
            plain, spans = personal_data.all_spans(text)
            assert plain == expected and set(plain) <= set(spans), text


@pytest.mark.parametrize("text", ["we met at noon dot", "look at the dot on page one 12 3", "10l of 2O", "look at example.com", "open from 9 at example.com", "grew 3.5 at 4.25", "one two three", "10.0.0.256", "", "a@b"])
def test_prose_is_left_alone(text):
    assert personal_data.redacted(text) == text


def test_stages_leave_columns_of_any_name_alone(spark):
    taken = ["key", "sha", "keep", "keep_print", "print", "redacted", "left", "statistic_n_words", "KEY_"]
    schema = "doc_id long, text string, " + ", ".join(f"`{name}` string" for name in taken)
    words = " ".join(f"word{n}" for n in range(60))
    rows = [(k, t, *taken) for k, t in enumerate([words, words, words + " end", "jane@example.com " + words[9:]])]
    docs = spark.createDataFrame(rows + [(3, "another text " + words, *taken)], schema)
    items = spark.createDataFrame([(1, "word1 word2")], "item_id long, text string")
    for stage in (
        exact_duplicates.drop_duplicates,
        near_duplicates.keep_first,
        personal_data.redact,
        lambda d: quality_rules.keep_good(d, spark.createDataFrame([], "doc_id long, quality int")),
        lambda d: benchmark_overlap.remove_overlaps(d, items),
    ):
        left = stage(docs)
        assert left.columns == docs.columns
        assert {tuple(row)[2:] for row in left.collect()} == {tuple(taken)}


def test_redaction_keeps_rows_and_columns(docs, texts):
    assert personal_data.redact(docs).exceptAll(docs).count() == 0
    assert personal_data.find_personal_data(docs).count() == len(texts)


def test_quality_rules_learn_what_sets_bad_texts_apart(spark):
    good = [(k, "plain words here and there " * 3 + " ".join(f"w{k}x{n}" for n in range(60)), 1) for k in range(150)]
    bad = [(k, " ".join(f"w{k}x{n}###" for n in range(70)), 0) for k in range(150, 300)]
    rows = spark.createDataFrame(good + bad + [(300, None, None), (301, "short", 1)], "doc_id long, text string, quality int")
    judged = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.judge(rows, rows).collect()}
    assert all(judged[k] == (False, k < 150) for k in range(300))
    assert judged[300] == judged[301] == (True, False)
    assert quality_rules.keep_good(rows, rows).columns == rows.columns
    assert quality_rules.keep_good(rows, rows.limit(0)).count() == 300


def test_languages_are_told_apart(spark):
    chance = random.Random(3)
    sounds = {"aa": ["ba", "lo", "mi"], "bb": ["tsch", "urk", "gno"]}
    make = lambda lang: " ".join("".join(chance.choices(sounds[lang], k=3)) for _ in range(30))
    rows = [(k, make(lang), lang) for k in range(200) for lang in [("aa", "bb")[k % 2]]]
    table = spark.createDataFrame(rows + [(900, None, "aa"), (901, "123 !", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify(table, F.col("doc_id") < 150).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in rows)
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[900].score == 0
    untaught = language_id.identify(table, F.lit(False)).collect()
    assert {r.lang_pred for r in untaught} == {"und"}


def test_rare_sequences_of_a_large_language_count(spark):
    # Made-up texts: "aa" has over 500,000 sequences seen twice, and some in other letters seen once.
    chance = random.Random(4)
    common = ["".join(map(chr, chance.choices(range(0x4E00, 0x9F00), k=20_000))) for _ in range(30)]
    rare = ["".join(chance.choices("abcdefgh", k=300)) for _ in range(8)]
    other = ["".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=300)) for _ in range(8)]
    taught = [(t, "aa") for t in common * 2 + rare] + [(t, "bb") for t in other]
    sought = [(text[50:250], None) for text in rare]
    rows = [(k, *row) for k, row in enumerate(taught + sought)]
    counts = language_id.count_sequences(spark.createDataFrame(taught, "text string, lang string").select("lang", "text"))
    model = language_id.build_model(counts)
    keys = language_id.map_model(model)[-2][0]
    assert len(keys) == counts.select("key").distinct().count() > 500_000 and (keys[1:] > keys[:-1]).all()
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(table, F.col("lang").isNotNull()).where(F.col("doc_id") >= len(taught)).collect()
    assert [r.lang_pred for r in found] == ["aa"] * len(sought)


def test_rejection_is_calibrated_for_rare_languages(spark):
    rows = [("aa", "balo milo", k) for k in range(4500)] + [("bb", "urk gno", k) for k in range(5000, 5010)]
    aside = spark.createDataFrame(rows, "lang string, text string, draw long")
    model = language_id.build_model(language_id.count_sequences(aside.select("lang", "text")))
    assert np.isfinite(language_id._calibrate(aside, model)[0]).all()


def test_url_rules_and_cascades(spark):
    rules = [url_filter.Rule.parse(*r) for r in [("allow", "org/"), ("block", "a.org/x/"), ("block", "com/de/")]]
    urls = ["http://B.org/y?z", "http://c.a.org/x/1", "http://q.com/de/1", "http://q.com/en/1", "nothing", None, "x://r.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {
        0: ("b.org", "/y", "org/", "allow"),
        1: ("c.a.org", "/x/1", "a.org/x/", "block"),
        2: ("q.com", "/de/1", "com/de/", "block"),
        3: ("q.com", "/en/1", None, "block"),  # its host is blocked more often than allowed
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("r.com", "", None, "allow"),
    }
