"""Language identification with interpolated Kneser-Ney models of characters.

One model of four-character sequences per language is counted over all training
texts. Each level of the models is a sorted array of sequence keys with one log
probability per language, computed in Spark and memory-mapped by the tasks. A text gets the language
with the lowest cross-entropy per character.
"""

from __future__ import annotations

import fcntl
import os
from collections.abc import Iterator
from contextlib import ExitStack
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.shared import map_texts, publish_parts, published_path, text_slices, written

ORDER = 4
UNKNOWN = "und"
KEPT_AT_ONCE = 1_000_000
_letters: list[np.ndarray] = []


def letter_codes() -> np.ndarray:
    """For each code point of the basic plane its lower-case letter, or a space if it is no letter."""
    if not _letters:
        table = np.full(1 << 16, 32, dtype=np.uint64)
        for code in range(1 << 16):
            if chr(code).isalpha():
                lower = chr(code).lower()
                table[code] = ord(lower) if len(lower) == 1 and ord(lower) < 1 << 16 else code
        _letters.append(table)
    return _letters[0]


def sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys of the sequence ending at each character, first position of each text, letters in each text).

    A key packs four characters in 64 bits, the last one lowest; every text starts
    after spaces.
    """
    pad = " " * (ORDER - 1)
    joined = pad + pad.join(texts)
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = letter_codes()[np.minimum(points, 0xFFFF)]
    other = np.flatnonzero(points > 0xFFFF)
    letters[other] = [0xFFFF if chr(p).isalpha() else 32 for p in points[other].tolist()]
    keys = letters[ORDER - 1 :].copy()
    for back in range(1, ORDER):
        keys |= letters[ORDER - 1 - back : len(letters) - back] << np.uint64(16 * back)
    starts = np.cumsum([0] + [len(t) + ORDER - 1 for t in texts])[:-1]
    is_letter = np.concatenate(([0], np.cumsum(letters[ORDER - 1 :] != 32)))
    ends = starts + np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    return keys, starts, is_letter[ends] - is_letter[starts]


def count_sequences(texts: DataFrame) -> DataFrame:
    """``lang``, ``key`` and ``n`` over all rows of ``texts`` (``lang``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def out() -> Iterator[pa.RecordBatch]:
            for lang, (keys, n) in held.items():
                columns = [pa.array([lang]).take(pa.array(np.zeros(len(keys), np.int32))), pa.array(keys.view(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "key", "n"])
            held.clear()

        for batch in batches:
            for langs, values in text_slices(batch):
                langs = langs.to_pylist()
                for lang in sorted(set(langs)):
                    own = [t for t, l in zip(values, langs) if l == lang]
                    keys, starts, _ = sequences(own)
                    inside = np.ones(len(keys), dtype=bool)  # not the padding between texts
                    inside[(starts[1:, None] - np.arange(1, ORDER)).ravel()] = False
                    keys, n = np.unique(keys[inside], return_counts=True)
                    if lang in held:
                        keys, at = np.unique(np.concatenate((held[lang][0], keys)), return_inverse=True)
                        n = np.bincount(at, np.concatenate((held[lang][1], n)), len(keys)).astype(np.int64)
                    held[lang] = keys, n
                if sum(len(k) for k, _ in held.values()) > KEPT_AT_ONCE:
                    yield from out()
        yield from out()

    return texts.mapInArrow(run, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))


def _shorter(keys: np.ndarray, characters: int) -> np.ndarray:
    """Only the last ``characters`` of each key."""
    return keys & np.uint64((1 << 16 * characters) - 1)


def _discount(once: int, twice: int) -> float:
    return min(max(once / (once + 2 * twice), 0.1), 0.9) if once else 0.5


def count_levels(counts: DataFrame, langs: list[str]) -> list[DataFrame]:
    """For every length, shortest first, the ``key`` of each sequence and its count per language, ``n0`` and so on.

    Shorter sequences count in how many sequences of one more character they end.
    """
    own = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)) for lang in langs]
    levels = [counts.groupBy("key").agg(*[n.cast("double").alias(f"n{k}") for k, n in enumerate(own)])]
    levels[0] = written(levels[0], "sequences")
    for characters in range(ORDER - 1, 0, -1):
        shorter = F.col("key").bitwiseAND(F.lit((1 << 16 * characters) - 1)).alias("key")
        kinds = [F.sum((F.col(f"n{k}") > 0).cast("double")).alias(f"n{k}") for k in range(len(langs))]
        levels.insert(0, written(levels[0].groupBy(shorter).agg(*kinds), "sequences"))
    return levels


def fit_level(level: DataFrame, below: DataFrame | None, characters: int, letters: int) -> tuple[DataFrame, DataFrame]:
    """Interpolated probabilities of the sequences of one length, and the weights of their contexts.

    Both have a ``key`` and a column per language, ``p0`` and so on. In a language
    without a sequence its probability is that of the shorter one, weighted; an unseen
    context has weight 1.
    """
    width = range(len(level.columns) - 1)
    rare = [F.count_if(F.col(f"n{k}") == times) for k in width for times in (1, 2)]
    seen = level.agg(*rare).first()
    discounts = [_discount(seen[2 * k], seen[2 * k + 1]) for k in width]
    context = F.shiftrightunsigned("key", 16).alias("context")
    sums = [F.sum(f"n{k}").alias(f"t{k}") for k in width]
    kinds = [F.sum((F.col(f"n{k}") > 0).cast("double")).alias(f"kinds{k}") for k in width]
    weights = [
        F.when(F.col(f"t{k}") > 0, d * F.col(f"kinds{k}") / F.col(f"t{k}")).otherwise(1.0).alias(f"w{k}")
        for k, d in enumerate(discounts)
    ]
    contexts = level.groupBy(context).agg(*sums, *kinds).select("context", *[f"t{k}" for k in width], *weights)
    contexts = written(contexts, "contexts")
    rows = level.select("*", context).join(contexts, "context")
    lower = [F.lit(1 / letters) for _ in width]
    if below is not None:
        shorter = F.col("key").bitwiseAND(F.lit((1 << 16 * (characters - 1)) - 1)).alias("shorter")
        names = [F.col(f"p{k}").alias(f"lower{k}") for k in width]
        rows = rows.select("*", shorter).join(below.select(F.col("key").alias("shorter"), *names), "shorter")
        lower = [F.col(f"lower{k}") for k in width]
    own = [F.when(F.col(f"n{k}") > 0, (F.col(f"n{k}") - d) / F.col(f"t{k}")).otherwise(0.0) for k, d in enumerate(discounts)]
    values = [(own[k] + F.col(f"w{k}") * lower[k]).alias(f"p{k}") for k in width]
    return (
        written(rows.select("key", *values), "probabilities"),
        contexts.select(F.col("context").alias("key"), *[F.col(f"w{k}").alias(f"p{k}") for k in width]),
    )


class Model(NamedTuple):
    """The languages in order of name, how many letters they have, and the published files of the model."""

    langs: list[str]
    letters: int
    files: list[str]


def build_model(counts: DataFrame) -> Model:
    """Interpolated Kneser-Ney models from ``lang``, ``key`` and ``n``, for scoring all languages at once.

    For every length there are two tables: the keys any language has seen with a log
    probability per language, and the contexts with the log weight of their shorter
    sequence. Tasks compute them and write them in ranges of keys.
    """
    counts = written(counts, "sequences")
    langs = sorted(row.lang for row in counts.select("lang").distinct().collect())  # one row per language
    if not langs:
        return Model([], 0, [])
    levels = count_levels(counts, langs)
    letters = levels[0].count() + 1
    below, tables = None, []
    for characters, level in enumerate(levels, 1):
        below, contexts = fit_level(level, below, characters, letters)
        tables += [below, contexts]
    logs = F.array(*[F.log2(f"p{k}").cast("float") for k in range(len(langs))]).alias("logs")
    rows = reduce(DataFrame.union, [t.select(F.lit(k).alias("table"), "key", logs) for k, t in enumerate(tables)])
    unsigned = F.col("key").bitwiseXOR(F.lit(-(1 << 63)))  # puts keys with the highest bit last
    in_order = rows.repartitionByRange("table", unsigned).sortWithinPartitions("table", unsigned)
    return Model(langs, letters, publish_parts(in_order, "languages"))


def map_model(model: Model) -> list[tuple[np.ndarray, np.ndarray]]:
    """The (keys, logs) of every table of a published model, memory-mapped.

    The first process of an executor joins the ranges to one file per column.
    """
    folder = published_path(model.files[0]) + "-joined"
    os.makedirs(folder, exist_ok=True)
    paths = [(f"{folder}/keys{k}", f"{folder}/logs{k}") for k in range(2 * ORDER)]
    with open(f"{folder}/lock", "w") as lock:
        fcntl.flock(lock, fcntl.LOCK_EX)
        if not os.path.exists(f"{folder}/done"):
            with ExitStack() as stack:
                columns = [[stack.enter_context(open(path, "wb")) for path in pair] for pair in paths]
                for name in model.files:
                    for batch in pq.ParquetFile(published_path(name)).iter_batches():
                        edges = np.searchsorted(batch.column("table").to_numpy(), np.arange(2 * ORDER + 1))
                        for (keys, logs), start, end in zip(columns, edges[:-1], edges[1:]):
                            part = batch.slice(start, end - start)
                            keys.write(part.column("key").to_numpy().tobytes())
                            logs.write(part.column("logs").flatten().to_numpy().tobytes())
            open(f"{folder}/done", "w").close()
    mapped = lambda path, kind: np.memmap(path, dtype=kind, mode="r").view(np.ndarray)
    return [(mapped(keys, np.uint64), mapped(logs, np.float32).reshape(-1, len(model.langs))) for keys, logs in paths]


class Scorer:
    """Cross-entropies of texts under every language of a model."""

    def __init__(self, model: Model):
        self.floor = np.full(len(model.langs), -np.log2(model.letters))
        tables = map_model(model)
        self.tables = [(*tables[k], *tables[k + 1]) for k in range(0, len(tables), 2)]

    def logs(self, keys: np.ndarray, length: int = ORDER) -> np.ndarray:
        if not length:
            return np.broadcast_to(self.floor, (len(keys), len(self.floor)))
        own, logs, contexts, weights = self.tables[length - 1]
        at = np.minimum(np.searchsorted(own, keys), len(own) - 1)
        out = logs[at]
        missing = np.flatnonzero(own[at] != keys)
        if len(missing):
            sought = keys[missing]
            context = sought >> np.uint64(16)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            weight = np.where((contexts[at] == context)[:, None], weights[at], 0)
            out[missing] = weight + self.logs(_shorter(sought, length - 1), length - 1)
        return out

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(bits per character for each text and language, letters in each text)."""
        keys, starts, letters = sequences(texts)
        out = np.full((len(texts), len(self.floor)), np.inf)
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        step = 1 << 18
        sums = np.zeros((len(texts), len(self.floor)))
        owner = np.repeat(np.arange(len(texts)), sizes)
        places = np.arange(len(owner)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        for at in range(0, len(owner), step):
            part = owner[at : at + step]
            logs = self.logs(keys[places[at : at + step]])
            first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            sums[part[first]] -= np.add.reduceat(logs, first, axis=0, dtype=np.float64)
        filled = sizes > 0
        out[filled] = sums[filled] / sizes[filled, None]
        return out, letters


def identify(
    docs: DataFrame,
    training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The language of every whole text, one row per row of ``docs``.

    The rows where ``training`` is true, with a text and a language, teach the model;
    predictions look at the text only. Returns the id, ``lang_pred`` (``und`` for a null
    text or one without letters, or when nothing could be learned), ``score`` from 0
    to 1, and ``rejected``: the text is less like its best language than all but 1 in
    200 of the training texts set aside. Equal entropies go to the first language in
    order of name.
    """
    known = docs.where(training & F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("draw")
    ).withColumn("aside", F.pmod("draw", F.lit(32)) == 0)
    model = build_model(count_sequences(known.where("NOT aside").select("lang", "text")))
    langs = model.langs
    if not langs:
        return docs.select(
            F.col(id_col), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected")
        )
    limit, spread = _calibrate(known.where("aside"), model)

    def run(texts: list[str]) -> list:
        bits, letters = _scorer(model).entropies(texts)
        found = letters > 0
        best = bits.argmin(axis=1)
        lowest = np.where(found, bits.min(axis=1), 0)
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        behind = np.where(found[:, None], bits - lowest[:, None], 0) * np.minimum(sizes, 100)[:, None]
        score = 1 / np.exp2(-behind).sum(axis=1)
        beyond = np.maximum(lowest - limit[best], 0)
        score = np.where(found, score * np.exp(-beyond / spread[best]), 0)
        return [
            pa.array([langs[b] if f else UNKNOWN for b, f in zip(best.tolist(), found.tolist())], pa.string()),
            pa.array(score),
            pa.array(~found | (beyond > 0)),
        ]

    return map_texts(docs, id_col, text_col, "lang_pred string, score double, rejected boolean", run)


_scorers: dict[str, Scorer] = {}


def _scorer(model: Model) -> Scorer:
    """The published model, mapped once per Python process."""
    name = model.files[0]
    if name not in _scorers:
        _scorers.clear()
        _scorers[name] = Scorer(model)
    return _scorers[name]


def _calibrate(aside: DataFrame, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Per language the entropy that 1 in 200 of its own texts exceeds, and the spread of its texts.

    All texts set aside count, so that rare languages have theirs too.
    """
    langs = model.langs
    scored = map_texts(
        aside.where(F.col("lang").isin(langs)), "lang", "text", "bits array<double>",
        lambda texts: [list(_scorer(model).entropies(texts)[0])],
    )
    own = F.element_at("bits", F.array_position(F.array(*map(F.lit, langs)), F.col("lang")).cast("int"))
    rows = scored.select("lang", own.alias("own")).groupBy("lang").agg(
        F.percentile_approx("own", 0.995, 10_000).alias("limit"), F.stddev_pop("own").alias("spread")
    )
    limit, spread = np.full(len(langs), np.inf), np.ones(len(langs))
    for row in rows.collect():  # one row per language
        limit[langs.index(row.lang)], spread[langs.index(row.lang)] = row.limit, max(row.spread, 0.05)
    return limit, spread
