"""Phrases whose words occur together more often than chance explains.

Frequent phrases are found by dynamic itemset counting. The corpus is cut into shards
that are scanned in turn, round and round. A phrase is counted from the scan after
the one in which both phrases of one word less have reached the threshold, for one
full cycle, so phrases of different lengths are counted in the same scan.

Which phrases have reached the threshold, and when, stands in a table of fixed size
that several phrases may share a cell of. Sharing only lets more phrases be counted.

While they are counted, phrases go by two numbers, a hash of all their words and one of
their last word, 64 bits each. Most of them never reach the threshold, so only those that
do get their words back: the two hashes also give the hash of the phrase without its last
word. Two words of a language would have to share a 64-bit hash for a count to be wrong.

Words are what stands between spaces and tabs, A-Z lower-cased. Phrases never cross
punctuation, line ends or texts. Null texts and texts without words hold no phrases,
and a null language is a language of its own, ``und``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.shared import publish_parts, published_path, text_slices, written

LONGEST = 5
SHARDS = 2
CHUNK_WORDS = 1_000_000
CELL_BITS = 24
NEVER = 1 << 14  # later than any scan
PIECE_END = b"\xff"  # never occurs in UTF-8
BREAKS = b".,;:!?\n\v\f\r"
TO_WORDS = bytes.maketrans(
    bytes(range(65, 91)) + b"\t" + BREAKS, bytes(range(97, 123)) + b" " + PIECE_END * len(BREAKS)
)
GAP = re.compile(b"[ \t" + BREAKS + b"]")
READ_BYTES = 4_000_000
TURN = 13  # bits by which a phrase's hash is rotated before a word is added


def words_of(data: bytes) -> Iterator[list[bytes]]:
    """The words of encoded text in lists of bounded size, ``PIECE_END`` between pieces."""
    start = 0
    while start < len(data):
        gap = GAP.search(data, start + READ_BYTES)
        end = gap.end() if gap else len(data)
        yield data[start:end].translate(TO_WORDS).replace(PIECE_END, b" " + PIECE_END + b" ").split()
        start = end


class Chunk:
    """Words of one language, numbered in the order they first occur; number 0 ends a piece."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.numbers[PIECE_END]
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: str) -> None:
        for words in words_of(text.encode()):
            self.parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
            self.size += len(words)
        self.parts.append(np.zeros(1, dtype=np.int32))


def numbered_chunks(docs: DataFrame, text_col: str, lang_col: str, shards: int) -> DataFrame:
    """The corpus as chunks of word numbers with their vocabularies, dealt to ``shards``.

    Texts are read once; every scan afterwards reads the numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId()
        chunks: dict[str, Chunk] = defaultdict(Chunk)
        held = 0
        for batch in batches:
            for langs, texts in text_slices(batch):
                for lang, text in zip(langs.to_pylist(), texts):
                    chunk = chunks[lang]
                    held -= chunk.size
                    chunk.add(text)
                    held += chunk.size + 100  # a language has a cost of its own
                    if held > CHUNK_WORDS:
                        yield rows(chunks, turn)
                        chunks, held, turn = defaultdict(Chunk), 0, turn + 1
        yield rows(chunks, turn)

    def rows(chunks: dict[str, Chunk], turn: int) -> pa.RecordBatch:
        numbers = [np.concatenate(c.parts) for c in chunks.values()]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([turn % shards] * len(chunks), pa.int32()),
                pa.array(list(chunks), pa.string()),
                pa.array([list(c.numbers)[1:] for c in chunks.values()], pa.list_(pa.binary())),
                pa.array([n.tobytes() for n in numbers], pa.binary()),
                pa.array([int(np.count_nonzero(n)) for n in numbers], pa.int64()),
            ],
            names=["shard", "lang", "vocabulary", "numbers", "n"],
        )

    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")), F.coalesce(F.col(text_col), F.lit("")))
    return texts.mapInArrow(run, "shard int, lang string, vocabulary array<binary>, numbers binary, n long")


class Reached:
    """For every cell, the scan in which a phrase of it first reached the threshold."""

    def __init__(self, cell_bits: int) -> None:
        self.scans = np.full(1 << cell_bits, NEVER, dtype=np.int16)
        self.known: list[str] = []

    def update(self, files: list[tuple[int, str]]) -> np.ndarray:
        if self.known != [name for _, name in files[: len(self.known)]]:
            self.scans[:] = NEVER
            self.known = []
        for scan, name in files[len(self.known) :]:
            cells = pq.read_table(published_path(name), columns=["cell"]).column(0).to_numpy()
            self.scans[cells] = np.minimum(self.scans[cells], scan)
            self.known.append(name)
        return self.scans


_reached: dict[int, Reached] = {}


def reached_scans(files: list[tuple[int, str]], cell_bits: int) -> np.ndarray:
    """The cells of the published ``files``, kept in this Python process from scan to scan."""
    if cell_bits not in _reached:
        _reached[cell_bits] = Reached(cell_bits)
    return _reached[cell_bits].update(files)


def _with_word(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word at the end; ``_without_last`` undoes it."""
    return (hashes << np.uint64(TURN) | hashes >> np.uint64(64 - TURN)) ^ words


def _without_last() -> Column:
    turned = F.col("phrase").bitwiseXOR(F.col("last"))
    return F.shiftrightunsigned(turned, TURN).bitwiseOR(F.shiftleft(turned, 64 - TURN))


def phrases_in_chunk(
    lang: str, vocabulary: pa.Array, numbers: np.ndarray, scan: int, shards: int, longest: int, reached: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """The phrases that are counted in this scan and occur in the chunk, with their counts.

    A phrase that starts in a scan is counted in that one and the ``shards`` - 1 next ones.
    """
    seed = xxhash.xxh64_intdigest(lang.encode(), 42)  # as Spark's xxhash64(lang, word)
    of_word = np.array([0, *(xxhash.xxh64_intdigest(w.as_buffer(), seed) for w in vocabulary)], dtype=np.uint64)
    single = of_word[numbers]
    first_bits = np.uint64(65 - len(reached).bit_length())  # a phrase's cell is the first bits of its hash
    hashes, inside = single, numbers > 0
    starts = np.zeros(len(numbers), dtype=np.int16)
    for size in range(1, longest + 1):
        if size > 1:
            scans = reached[hashes >> first_bits]
            starts = np.maximum(scans[:-1], scans[1:]) + 1
            hashes = _with_word(hashes[:-1], single[size - 1 :])
            inside = inside[:-1] & (numbers[size - 1 :] > 0)
        at = np.flatnonzero(inside & (starts <= scan) & (scan < starts + shards))
        if not len(at):
            continue
        at = at[np.argsort(hashes[at])]
        phrases, last = hashes[at], single[at + size - 1]
        other = (phrases[1:] != phrases[:-1]) | (last[1:] != last[:-1])
        first = np.flatnonzero(np.concatenate([[True], other]))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(phrases[first].view(np.int64)),
                pa.array(last[first].view(np.int64)),
                pa.array(starts[at[first]].astype(np.int32) << 3 | size),
                pa.array(np.diff(first, append=len(at))),
            ],
            names=["phrase", "last", "stage", "n"],
        )


# The stage of a phrase is the scan it starts in and its number of words, in one number.
START, SIZE = "shiftright(stage, 3)", "stage & 7"


def scan_shard(
    chunks: DataFrame, scan: int, shards: int, longest: int, files: list[tuple[int, str]], cell_bits: int
) -> DataFrame:
    """Counts of the phrases that are due in one scan, per chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = reached_scans(files, cell_bits)
        for batch in batches:
            for k in range(len(batch)):
                lang, vocabulary, numbers = (column[k] for column in batch.columns)
                ids = np.frombuffer(numbers.as_buffer(), dtype=np.int32)
                yield from phrases_in_chunk(lang.as_py(), vocabulary.values, ids, scan, shards, longest, reached)

    due = chunks.where(F.col("shard") == scan % shards).select("lang", "vocabulary", "numbers")
    return due.mapInArrow(run, "phrase long, last long, stage int, n long")


def frequent_phrases(
    chunks: DataFrame, least: int, longest: int = LONGEST, shards: int = SHARDS, cell_bits: int = CELL_BITS
) -> DataFrame:
    """``phrase``, ``last``, ``size`` and exact count ``n`` of every phrase that occurs ``least`` times or more."""
    files: list[tuple[int, str]] = []
    finished: list[DataFrame] = []
    running = None
    last_reached = scan = 0
    cell = F.shiftrightunsigned("phrase", 64 - cell_bits).cast("int").alias("cell")
    while scan < shards or scan - last_reached <= shards:
        found = scan_shard(chunks, scan, shards, longest, files, cell_bits)
        now = found.withColumn("known", F.lit(False))
        if running is not None:
            now = now.union(running.select(*found.columns, F.col("n") >= least))
        totals = now.groupBy("phrase", "last", "stage").agg(F.sum("n").alias("n"), F.max("known").alias("known"))
        ended = F.expr(START) + shards - 1 <= scan
        totals = written(totals.where(~ended | (F.col("n") >= least)), "phrases")
        finished.append(totals.where(ended).select("phrase", "last", F.expr(SIZE).alias("size"), "n"))
        running = totals.where(~ended)
        fresh = totals.where((F.col("n") >= least) & ~F.col("known") & (F.expr(SIZE) < longest))
        if not fresh.isEmpty():
            files = files + [(scan, name) for name in publish_parts(fresh.select(cell).distinct(), "reached")]
            last_reached = scan
        scan += 1
    return reduce(DataFrame.union, finished)


def in_words(frequent: DataFrame, chunks: DataFrame, longest: int = LONGEST) -> DataFrame:
    """``lang``, ``phrase`` as text, ``size`` and ``n`` of frequent phrases.

    Words are looked up in the vocabularies; a longer phrase is one of a word less, which
    is frequent too, and its last word.
    """
    vocabulary = chunks.select("lang", F.explode("vocabulary").alias("word")).distinct()
    texts = vocabulary.select(F.xxhash64("lang", "word").alias("phrase"), "lang", F.col("word").cast("string").alias("text"))
    words = written(frequent.where("size = 1").join(texts, "phrase").select("phrase", "lang", "text", "size", "n"), "words")
    named = [words]
    for size in range(2, longest + 1):
        front = named[-1].select(F.col("phrase").alias("front"), "lang", F.col("text").alias("front_text"))
        last = words.select(F.col("phrase").alias("last"), F.col("text").alias("last_text"))
        longer = frequent.where(F.col("size") == size).withColumn("front", _without_last()).join(front, "front").join(last, "last")
        text = F.concat_ws(" ", "front_text", "last_text").alias("text")
        named.append(written(longer.select("phrase", "lang", text, "size", "n"), "named"))
    return reduce(DataFrame.union, named).select("lang", F.col("text").alias("phrase"), "size", "n")


def _part(first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def score(frequent: DataFrame, totals: DataFrame) -> DataFrame:
    """Every phrase of two words or more with the cut that explains it best.

    Of all cuts in two, the one with the lowest ``score`` counts (the smallest first part
    if equal): 1,000 times how much more often the phrase occurs than its parts would
    meet by chance, rounded down. ``l`` and ``r`` are the counts of its parts.
    """
    phrases = frequent.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("left"),
                       _part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        known = frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
        cuts = cuts.join(known, ["lang", side])
    value = F.expr(  # the products may pass 64 bits
        "(CAST(a AS DECIMAL(17,0)) * CAST(1000 * n AS DECIMAL(20,0))) div (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))"
    )
    best = cuts.join(totals, "lang").groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(value.alias("score"), "k", "l", "r")).alias("best")
    )
    return best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")


def outside_longer(scored: DataFrame) -> DataFrame:
    """Without the phrases that only ever occur inside one and the same longer phrase."""
    words = scored.select("lang", "a", F.split("phrase", " ").alias("words")).where(F.size("words") > 2)
    sizes = words.select("*", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
    parts = sizes.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("first"))
    held = parts.select("lang", _part(F.col("first"), F.col("size")).alias("phrase"), "a").distinct()
    return scored.join(held, ["lang", "phrase", "a"], "left_anti")


def collocations(
    docs: DataFrame,
    least: int = 100,
    most: int = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
    cell_bits: int = CELL_BITS,
) -> DataFrame:
    """The ``most`` best-scoring phrases of two to five words of each language.

    Phrases that occur fewer than ``least`` times, or only inside one longer phrase, don't
    count. Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its parts, the
    words ``n`` of the language, and ``score``; see ``score``. Equal scores go by count, then by the phrase's bytes.
    """
    chunks = written(numbered_chunks(docs, text_col, lang_col, SHARDS), "chunks", by=["shard"])
    totals = chunks.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = in_words(written(frequent_phrases(chunks, least, cell_bits=cell_bits), "frequent"), chunks)
    scored = outside_longer(written(score(frequent, totals), "scored"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = scored.withColumn("rank", order).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
