"""Benchmark passages, collocations and hard negatives against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from crashlens.llm import benchmark_overlap, collocations, hard_negatives
from pyspark.sql import functions as F

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def made_texts(seed: int, count: int, words: str = "a b c d Aé ß9 été") -> list[str | None]:
    chance = random.Random(seed)
    gaps = [" "] * 6 + ["\t", "\n", ". ", " - ", "  "]
    make = lambda: "".join(chance.choice(words.split()) + chance.choice(gaps) for _ in range(chance.randint(0, 40)))
    return [None, "", " ", "...", "\x00", "a", "A" * 5000] + [make() for _ in range(count)]


@pytest.mark.parametrize("piece_words, automaton_words", [(20_000, 500_000), (7, 30)])
def test_benchmark_passages_equal_brute_force(spark, monkeypatch, piece_words, automaton_words):
    monkeypatch.setattr(benchmark_overlap, "PIECE_WORDS", piece_words)
    monkeypatch.setattr(benchmark_overlap, "AUTOMATON_WORDS", automaton_words)
    window = 4
    items = list(enumerate(made_texts(1, 12))) + [(None, "b b b b b"), (3, "d c d c"), (3, "d c d c"), (40, "ß9 a")]
    texts = made_texts(2, 60) + ["x " * 30 + items[9][1] + " x" * 30]
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = ITEM_WORD.findall((text or "").translate(LOWER))
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[at : at + size]), set()).add("" if item is None else str(item))
    docs = spark.createDataFrame([(k, t, "extra") for k, t in enumerate(texts)], "doc_id long, text string, n_hit string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = {r.doc_id: r for r in benchmark_overlap.find_overlaps(docs, benchmark, window).collect()}
    left = {r.doc_id: r.text for r in benchmark_overlap.remove_overlaps(docs, benchmark, window, most_share=1.0).collect()}
    assert len(rows) == len(left) == len(texts)
    for k, text in enumerate(texts):
        words = ITEM_WORD.findall((text or "").translate(LOWER))
        hit, found = np.zeros(len(words), dtype=bool), set()
        for size in range(1, window + 1):
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit[at : at + size] = True
                    found |= windows[tuple(words[at : at + size])]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(rows[k]) == (k, len(words), hit.sum(), len(found), digest, bool(hit.any())), text
        kept = [w for w, h in zip(words, hit) if not h]
        assert ITEM_WORD.findall((left[k] or "").translate(LOWER)) == kept
        assert hit.any() or left[k] == text


def test_texts_without_benchmark_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_words for r in benchmark_overlap.find_overlaps(docs, none).orderBy("doc_id").collect()] == [2, 0]
    assert benchmark_overlap.find_overlaps(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
    over = benchmark_overlap.remove_overlaps(docs, docs.withColumnRenamed("doc_id", "item_id"))
    assert sorted(map(tuple, over.collect())) == [(1, ""), (2, None)]


@pytest.mark.parametrize("chunk_words, cell_bits", [(1_000_000, 24), (300, 6)])  # few cells are shared by many phrases
def test_collocations_equal_brute_force(spark, monkeypatch, chunk_words, cell_bits):
    least, most = 5, 30
    texts = made_texts(3, 150, "a b c new york A é :) x.y") + ["new york city hall now " * 9, "a\x1fb c\x1fd " * 8]
    rows = [(t, [None, "aa", "bb", "aa"][k % 4], k) for k, t in enumerate(texts)]
    counts, words_of = Counter(), Counter()
    for text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            counts.update((lang, *words[k : k + n]) for n in range(1, 6) for k in range(len(words) - n + 1))
    frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    inside = {
        (lang, *p[k : k + n])
        for (lang, *p), a in frequent.items()
        for n in range(2, len(p))
        for k in range(len(p) - n + 1)
        if a >= counts[(lang, *p[k : k + n])]
    }
    expected = []
    for (lang, *p), a in frequent.items():
        if (lang, *p) not in inside:
            cuts = [(counts[(lang, *p[:k])], counts[(lang, *p[k:])]) for k in range(1, len(p))]
            score, _, l, r = min((1000 * a * words_of[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            expected.append((lang, -score, -a, " ".join(p).encode(), l, r))
    expected.sort()
    seen: Counter = Counter()
    ranked = []
    for lang, score, a, phrase, l, r in expected:
        seen[lang] += 1
        if seen[lang] <= most:
            ranked.append((lang, seen[lang], phrase.decode(), -a, l, r, words_of[lang], -score))
    monkeypatch.setattr(collocations, "CHUNK_WORDS", chunk_words)
    docs = spark.createDataFrame(rows, "text string, lang string, n long").repartition(3)
    found = collocations.collocations(docs, least, most, cell_bits=cell_bits)
    assert sorted(map(tuple, found.collect())) == ranked
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_curve_visits_neighbours_in_turn():
    cells = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1).T
    places = hard_negatives.hilbert_places(cells, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("size", [1.0, 3e7])  # scores of the larger ones don't fit floating point
def test_hard_negatives_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", 8)
    chance = np.random.default_rng(6)
    centres = chance.normal(size=(3, 5))
    rows = [(k, int(label), (size * (centres[label] + chance.normal(size=5))).tolist(), "x") for k, label in enumerate(chance.integers(0, 3, 200))]
    rows += [(200 + k, 1, rows[7][2], "x") for k in range(40)] + [(300, 2, [size, size], "x")]
    odd = [(None, 1, [size] * 5, "x"), (401, None, [size] * 5, "x"), (402, 1, None, "x"), (403, 1, [], "x"),
           (404, 1, [size, None], "x"), (405, 2, [float("nan")], "x"), (406, 2, [float("inf")], "x"), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>, score string")
    whole = [[int(np.floor(v * 4)) for v in vector] + [0] * (5 - len(vector)) for _, _, vector, _ in rows]
    expected = []
    for k, (anchor, label, _, _) in enumerate(rows):
        if anchor % 10:
            continue
        scores = [(-sum(a * b for a, b in zip(whole[k], other)), row[0], row[1]) for other, row in zip(whole, rows)]
        scores.sort()
        for close, positive, _ in [s for s in scores if s[2] == label and s[1] != anchor][:3]:
            fits = [s for s in scores if s[2] != label and -30 * close <= -100 * s[0] <= -90 * close][:4]
            expected += [(anchor, positive, n + 1, s[1], -close, -s[0]) for n, s in enumerate(fits)]
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4, scale=4.0)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0
