"""Finding and removing passages of benchmark items in training texts.

The words of all items go into generalised suffix automata, each built by one task
from a bounded share of the items. Texts are streamed through them while the longest
match that ends at each word is tracked. A match counts once it is as long as a
window, or covers a whole item that is shorter than one.

Words are runs of letters and digits, A-Z lower-cased; every character beyond ASCII
counts as a letter. Null texts, and texts without words, match nothing. Items that
share an id are one item; a null id is an item of its own, listed as an empty string.
Texts and items may be of any length: both are read in pieces.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import workspace
from crashlens.llm.shared import append_columns, free_name, map_texts, pack_arrays, published_path, unpack_arrays

WINDOW = 10
PIECE_WORDS = 20_000  # a longer item is cut into overlapping pieces
AUTOMATON_WORDS = 500_000  # the most words in one automaton, give or take a few pieces
AUTOMATA_HELD = 16  # a process holds so many automata; further ones are read again for each slice of texts
READ_BYTES = 4_000_000

LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
NO_LETTER = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
TO_WORDS = bytes.maketrans(NO_LETTER + bytes(range(65, 91)), b" " * len(NO_LETTER) + bytes(range(97, 123)))
TEXT_END = b"\xff"  # never occurs in UTF-8
UNKNOWN, END = -1, -2


def words_of(data: bytes) -> Iterator[list[bytes]]:
    """The words of encoded text, in lists of bounded size."""
    start = 0
    while start < len(data):
        end = start + READ_BYTES
        part = data[start:end].translate(TO_WORDS)
        if end < len(data) and (cut := part.rfind(b" ") + 1):
            part = part[:cut]
        elif end < len(data):  # one word of several million characters
            more = re.compile(rb"[" + re.escape(NO_LETTER) + rb"]").search(data, end)
            part = data[start : more.start() if more else len(data)].translate(TO_WORDS)
        start += len(part)
        yield part.split()


class Automaton:
    """The generalised suffix automaton of sequences of word numbers."""

    def __init__(self) -> None:
        self.steps: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _copy(self, at: int, word: int, old: int) -> int:
        """Split off the strings of ``old`` that also end where ``at`` goes on with ``word``."""
        new = len(self.steps)
        self.steps.append(dict(self.steps[old]))
        self.link.append(self.link[old])
        self.length.append(self.length[at] + 1)
        self.link[old] = new
        while at >= 0 and self.steps[at].get(word) == old:
            self.steps[at][word] = new
            at = self.link[at]
        return new

    def extend(self, last: int, word: int) -> int:
        """The state of the sequence that led to ``last``, with one more word."""
        known = self.steps[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._copy(last, word, known)
        new = len(self.steps)
        self.steps.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        at = last
        while at >= 0 and word not in self.steps[at]:
            self.steps[at][word] = new
            at = self.link[at]
        if at >= 0:
            known = self.steps[at][word]
            self.link[new] = known if self.length[known] == self.length[at] + 1 else self._copy(at, word, known)
        return new

    def windows(self, sequence: list[int], size: int) -> Iterator[int]:
        """The state of every run of ``size`` words in a sequence that is part of the automaton."""
        at = 0
        for count, word in enumerate(sequence, 1):
            at = self.steps[at][word]
            while self.length[self.link[at]] >= size:
                at = self.link[at]
            if count >= size:
                yield at


def compile_automaton(items: list[str], texts: list[bytes], window: int) -> tuple[bytes, list[str], bytes]:
    """(vocabulary, ids of items, arrays) of the automaton of some items, given as words with spaces between.

    Its windows have marks: at the state of each one, which items hold it.
    """
    numbers: dict[bytes, int] = {}
    sequences = [[numbers.setdefault(w, len(numbers)) for w in text.split()] for text in texts]
    automaton = Automaton()
    for sequence in sequences:
        last = 0
        for word in sequence:
            last = automaton.extend(last, word)
    names = sorted(set(items))
    place = {name: k for k, name in enumerate(names)}
    marks = {
        (state, place[item])
        for item, sequence in zip(items, sequences)
        for state in automaton.windows(sequence, min(window, len(sequence)))
    }
    marked = np.array(sorted(marks), dtype=np.int64).reshape(-1, 2)
    holds = np.zeros(len(automaton.steps), dtype=bool)
    holds[marked[:, 0]] = True
    above = [-1] * len(holds)  # the nearest shorter suffix with marks
    for state in np.argsort(automaton.length, kind="stable")[1:].tolist():
        link = automaton.link[state]
        above[state] = link if holds[link] else above[link]
    width = len(numbers)
    steps = sorted((state * width + word, to) for state, out in enumerate(automaton.steps) for word, to in out.items())
    keys, targets = (np.array(c, dtype=np.int64) for c in zip(*steps))
    pairs = np.unique([a * width + b for s in sequences for a, b in zip(s, s[1:])] or np.zeros(0, dtype=np.int64))
    arrays = {
        "keys": keys,
        "targets": targets,
        "link": np.array(automaton.link, dtype=np.int64),
        "length": np.array(automaton.length, dtype=np.int64),
        "above": np.array(above, dtype=np.int64),
        "marks": np.searchsorted(marked[:, 0], np.arange(len(holds) + 1)),
        "items": marked[:, 1],
        "pairs": pairs.astype(np.int64),
        "shortest": np.array([min(min(map(len, sequences)), window)]),
    }
    return b" ".join(numbers), names, pack_arrays(arrays)


def item_pieces(items: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """``item`` and ``words`` of every item that has words; long ones in pieces that share their ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(*(column.to_pylist() for column in batch.columns)):
                held: list[bytes] = []
                fresh = False
                for words in words_of(text.encode()):
                    held += words
                    fresh = fresh or bool(words)
                    while len(held) > PIECE_WORDS:
                        yield piece(item, held[:PIECE_WORDS])
                        held = held[PIECE_WORDS - window + 1 :]
                        fresh = len(held) >= window
                if fresh:
                    yield piece(item, held)

    def piece(item: str, words: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([item]), pa.array([b" ".join(words)]), pa.array([len(words)])], names=["item", "words", "n"]
        )

    texts = items.select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    )
    return texts.mapInArrow(run, "item string, words binary, n long")


def build_automata(
    items: DataFrame, window: int = WINDOW, id_col: str = "item_id", text_col: str = "text"
) -> list[str]:
    """Build the automata of all items in tasks and let every executor fetch them; returns their files."""
    spark = items.sparkSession
    pieces = workspace.stored(item_pieces(items, window, id_col, text_col).distinct(), "items")
    total = pieces.agg(F.sum("n")).first()[0] or 0
    if not total:
        return []
    shards = -(-total // AUTOMATON_WORDS)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["item", "words"])
        words, names, arrays = compile_automaton(rows["item"].tolist(), rows["words"].tolist(), window)
        return pd.DataFrame({"words": [words], "items": [names], "arrays": [arrays]})

    sharded = pieces.withColumn("shard", F.pmod(F.xxhash64("item", "words"), F.lit(shards)))
    automata = sharded.groupBy("shard").applyInPandas(build, "words binary, items array<string>, arrays binary")
    path = workspace.fresh_dir(spark, "automata")
    automata.write.option("maxRecordsPerFile", 1).parquet(path)
    built = spark.read.parquet(path)
    filled = {row[0] for row in built.select("_metadata.file_name").distinct().collect()}  # tasks without rows write files too
    for file in built.inputFiles():
        if file.rsplit("/", 1)[1] in filled:
            spark.sparkContext.addFile(file)
    return sorted(filled)


class Matcher:
    """Streams word numbers through one automaton."""

    def __init__(self, words: bytes, items: list[str], arrays: np.ndarray):
        self.numbers = {word: k for k, word in enumerate(words.split())}
        self.width = len(self.numbers)
        self.numbers[TEXT_END] = END
        self.items = items
        parts = unpack_arrays(arrays)
        self.pairs = np.zeros(1 << 22, dtype=bool)
        self.pairs[self._cells(parts["pairs"])] = True
        self.shortest = int(parts["shortest"][0])
        self.parts = {name: memoryview(part) for name, part in parts.items()}

    def _cells(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    def encode(self, data: bytes) -> np.ndarray:
        get = self.numbers.get
        parts = [np.fromiter(map(get, words, repeat(UNKNOWN)), np.int64, len(words)) for words in words_of(data)]
        return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)

    def runs(self, ids: np.ndarray) -> list[tuple[int, int]]:
        """Stretches that may hold a match: all pairs of neighbours in them are likely to occur in an item."""
        known = ids >= 0
        linked = known[:-1] & known[1:]
        at = np.flatnonzero(linked)
        linked[at] = self.pairs[self._cells(ids[at] * self.width + ids[at + 1])]
        starts = np.flatnonzero(known & ~np.r_[False, linked])
        ends = np.flatnonzero(known & ~np.r_[linked, False]) + 1
        long = ends - starts >= self.shortest
        return list(zip(starts[long].tolist(), ends[long].tolist()))

    def match(self, ids: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(start, end, state) of windows and whole short items, the marks of ``state`` telling which items."""
        keys, targets, link, length, above, marks = (
            self.parts[name] for name in ("keys", "targets", "link", "length", "above", "marks")
        )
        width, count = self.width, len(keys)
        for start, end in self.runs(ids):
            state = longest = 0
            for at, word in enumerate(ids[start:end].tolist(), start + 1):
                while True:
                    key = state * width + word
                    place = bisect_left(keys, key)
                    if place < count and keys[place] == key:
                        state, longest = targets[place], longest + 1
                        break
                    if not state:
                        longest = 0
                        break
                    state = link[state]
                    longest = length[state]
                found = state
                while found > 0:
                    if marks[found] < marks[found + 1]:
                        size = min(length[found], self.window)
                        if size <= longest:
                            yield at - size, at, found
                    found = above[found]

    def held_by(self, state: int) -> list[str]:
        first, last = self.parts["marks"][state : state + 2]
        return [self.items[k] for k in self.parts["items"][first:last]]


@lru_cache(maxsize=AUTOMATA_HELD)
def _matcher(file: str, window: int) -> Matcher:
    row = pq.read_table(published_path(file)).to_pylist()[0]
    matcher = Matcher(row["words"], row["items"], np.frombuffer(row["arrays"], dtype=np.uint8))
    matcher.window = window
    return matcher


class Overlap(NamedTuple):
    """The words of a text that are part of matches, and the items they come from."""

    hit: np.ndarray
    items: set[str]


def overlaps(texts: list[str], files: list[str], window: int) -> list[Overlap]:
    """What each text shares with the items."""
    data = b"".join([text.encode() + b" " + TEXT_END + b" " for text in texts])
    found: list[Overlap] = []
    for file in files:
        matcher = _matcher(file, window)
        ids = matcher.encode(data)
        ends = np.flatnonzero(ids == END)
        starts = np.r_[0, ends[:-1] + 1]
        if not found:
            found = [Overlap(np.zeros(b - a, dtype=bool), set()) for a, b in zip(starts, ends)]
        seen = set()
        for start, end, state in matcher.match(ids):
            text = int(np.searchsorted(ends, start))
            found[text].hit[start - starts[text] : end - starts[text]] = True
            if (text, state) not in seen:
                seen.add((text, state))
                found[text].items.update(matcher.held_by(state))
    return found


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """How much of every whole text stands in benchmark items, one row per row of ``docs``.

    Returns the id, ``n_words``, ``n_hit`` (words inside a run of ``window`` words of an
    item, or inside a whole item of fewer), ``n_items`` and ``items_sha256`` (the items
    found, their ids sorted as text and comma-joined), and ``contaminated``.
    """
    files = build_automata(items, window, item_id_col, item_text_col)

    def run(texts: list[str]) -> list:
        if files:
            found = overlaps(texts, files, window)
        else:
            found = [Overlap(np.zeros(sum(map(len, words_of(t.encode()))), dtype=bool), set()) for t in texts]
        hits = [int(f.hit.sum()) for f in found]
        return [
            pa.array([len(f.hit) for f in found], pa.int64()),
            pa.array(hits, pa.int64()),
            pa.array([len(f.items) for f in found], pa.int64()),
            pa.array([hashlib.sha256(",".join(sorted(f.items)).encode()).hexdigest() for f in found], pa.string()),
            pa.array([h > 0 for h in hits], pa.bool_()),
        ]

    schema = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"
    return map_texts(docs, id_col, text_col, schema, run)


def cut(text: str, hit: np.ndarray, most_share: float) -> str:
    """The text without its hit words and what stands between them; empty if more than ``most_share`` is hit."""
    if not hit.any():
        return text
    if hit.mean() > most_share:
        return ""
    parts, done, last = [], 0, False
    for word, now in zip(LETTERS.finditer(text), hit.tolist()):
        if now and not last:
            parts.append(text[done : word.start()])
        if now:
            done = word.end()
        last = now
    return "".join([*parts, text[done:]])


def remove_overlaps(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    most_share: float = 0.5,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``docs`` with the passages of benchmark items cut out of their texts.

    A text with more than ``most_share`` of its words in such passages becomes empty.
    Other texts, null ones included, and all other columns stay as they are.
    """
    files = build_automata(items, window, item_id_col, item_text_col)
    if not files:
        return docs
    new = free_name(docs, "left")

    def run(texts: list[str]) -> list:
        left = [cut(t, f.hit, most_share) for t, f in zip(texts, overlaps(texts, files, window))]
        return [pa.array([a if a != t else None for a, t in zip(left, texts)], pa.string())]

    rows = append_columns(docs, text_col, f"{new} string", run)
    return rows.withColumn(text_col, F.coalesce(new, text_col)).drop(new)
