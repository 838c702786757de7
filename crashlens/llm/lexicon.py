"""Byte-pair encoding through a lexicon of the corpus's frequent words.

The most frequent space-delimited words are compiled, with their token ids,
into a minimal acyclic transducer: words share both their beginnings and
their endings, and the words skipped on the way to a word number it, which
addresses its ids. Tasks memory-map the file and look up whole batches of
words at once; words it does not hold are merged exactly.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.bpe import MEMO_CHARS, NO_SPACE, PieceEncoder
from crashlens.llm.shared import map_arrays, map_texts, pack_arrays, publish_file, published_path, text_slices

COUNTED_AT_ONCE = 500_000


def frequent_words(docs: DataFrame, text_col: str, size: int) -> list[str]:
    """The space-delimited words that make up at least 1 in ``size`` of all words, in word order.

    There can be no more than ``size`` of them, so they fit on the driver.
    Each task counts its own words first, so a word reaches the shuffle once
    per task (or per half million different words).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def out() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"]
            )
            seen.clear()
            return batch

        for batch in batches:
            for _, texts in text_slices(batch):
                for text in texts:
                    seen.update(text.split(" "))
                if len(seen) > COUNTED_AT_ONCE:
                    yield out()
        yield out()

    filled = F.coalesce(F.col(text_col), F.lit(""))
    spaces = F.char_length(filled) - F.char_length(F.replace(filled, F.lit(" "), F.lit("")))
    total = docs.agg(F.sum(spaces + 1)).first()[0] or 0
    texts = docs.select(F.lit(0).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = (
        texts.mapInArrow(count, "word string, n long")
        .where(F.length("word").between(1, MEMO_CHARS))
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    return sorted(row.word for row in counts.where(F.col("n") * size >= total).select("word").collect())


def compile_lexicon(entries: dict[str, bytes]) -> bytes:
    """The transducer of words to token ids as one flat file."""
    words = sorted((word.encode(), ids) for word, ids in entries.items())
    known: dict[tuple, int] = {}
    states: list[tuple] = []  # (final, arcs) of each finished state; arcs are (byte, state)
    sizes: list[int] = []  # words accepted from each state on

    def finish(final: bool, arcs: list[tuple[int, int]]) -> int:
        """The one state with this future, made when it is new."""
        key = (final, *arcs)
        if key not in known:
            known[key] = len(states)
            states.append((final, arcs))
            sizes.append(final + sum(sizes[target] for _, target in arcs))
        return known[key]

    open_states: list[list] = [[False, []]]  # the path of the last word
    last = b""

    def close(depth: int) -> None:
        while len(open_states) > depth + 1:
            final, arcs = open_states.pop()
            open_states[-1][1].append((last[len(open_states) - 1], finish(final, arcs)))

    for word, _ in words:
        shared = next((k for k, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        close(shared)
        open_states += [[False, []] for _ in word[shared:]]
        open_states[-1][0] = True
        last = word
    close(0)
    root = finish(*open_states[0])
    keys, targets, skips = [], [], []
    for state, (final, arcs) in enumerate(states):
        skipped = int(final)
        for byte, target in arcs:
            keys.append(state << 8 | byte)
            targets.append(target)
            skips.append(skipped)
            skipped += sizes[target]
    ids = b"".join(ids for _, ids in words)
    return pack_arrays(
        {
            "root": np.array([root], dtype="<i8"),
            "final": np.array([final for final, _ in states], dtype="u1"),
            "keys": np.array(keys, dtype="<i8"),
            "targets": np.array(targets, dtype="<i4"),
            "skips": np.array(skips, dtype="<i4"),
            "ends": np.cumsum([len(ids) for _, ids in words], dtype="<i8"),
            "ids": np.frombuffer(ids, dtype="u1"),
        }
    )


class Lexicon:
    """Looks words up in a memory-mapped transducer file."""

    def __init__(self, path: str):
        self.__dict__.update(map_arrays(path))

    def __call__(self, words: list[str]) -> list[bytes | None]:
        """The ids of each word, None for those it does not hold."""
        out: list[bytes | None] = [None] * len(words)
        sought = [k for k, w in enumerate(words) if 0 < len(w) <= MEMO_CHARS and w[0] != NO_SPACE]
        if not sought or not len(self.keys):
            return out
        data = [words[k].encode() for k in sought]
        lengths = np.fromiter(map(len, data), dtype=np.int64, count=len(data))
        letters = np.frombuffer(b"".join(data), dtype=np.uint8)
        starts = np.cumsum(lengths) - lengths
        at = np.array(sought)
        state = np.full(len(at), self.root[0], dtype=np.int64)
        number = np.zeros(len(at), dtype=np.int64)
        step = 0
        while len(at):
            done = lengths == step
            accepted = done & (self.final[state] == 1)
            for k, n in zip(at[accepted].tolist(), number[accepted].tolist()):
                out[k] = self.ids[self.ends[n - 1] if n else 0 : self.ends[n]].tobytes()
            go = ~done
            at, state, number, lengths, starts = at[go], state[go], number[go], lengths[go], starts[go]
            key = state << 8 | letters[starts + step]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            go = self.keys[arc] == key
            at, lengths, starts, arc = at[go], lengths[go], starts[go], arc[go]
            state, number = self.targets[arc].astype(np.int64), number[go] + self.skips[arc]
            step += 1
        return out


def encode_and_decode(
    docs: DataFrame,
    vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    lexicon_size: int = 200_000,
) -> DataFrame:
    """Token ids of every whole text and the text they decode to.

    Returns one row per row of ``docs``: the id, ``ids`` (token ids as
    little-endian unsigned 32-bit integers) and ``decoded``. A null or empty
    text has no ids and decodes to an empty text. ``vocabulary`` is the path of
    a byte-level BPE file, read once here; the lexicon holds
    the words that make up at least 1 in ``lexicon_size`` of all words. The ids never
    depend on it.
    """
    encoder = _encoder_of(docs, vocabulary, text_col, lexicon_size)

    def run(texts: list[str]) -> list:
        coder = encoder()
        ids = coder.encode(texts)
        return [pa.array(ids, pa.binary()), pa.array(map(coder.decode, ids), pa.string())]

    return map_texts(docs, id_col, text_col, "ids binary, decoded string", run)


def encoding_digests(
    docs: DataFrame,
    vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    lexicon_size: int = 200_000,
) -> DataFrame:
    """As ``encode_and_decode``, but only the token count and SHA-256 digests leave the task."""
    encoder = _encoder_of(docs, vocabulary, text_col, lexicon_size)

    def run(texts: list[str]) -> list:
        coder = encoder()
        ids = coder.encode(texts)
        return [
            pa.array([len(x) // 4 for x in ids], pa.int64()),
            pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
            pa.array([hashlib.sha256(coder.decode(x).encode()).hexdigest() for x in ids], pa.string()),
        ]

    return map_texts(docs, id_col, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string", run)


_encoders: dict[str, PieceEncoder] = {}


def _encoder_of(docs: DataFrame, vocabulary: str, text_col: str, lexicon_size: int):
    """A function that gives tasks their encoder, built once per Python worker."""
    spark = docs.sparkSession
    with open(vocabulary, "rb") as file:
        content = file.read()
    words = frequent_words(docs, text_col, lexicon_size)
    ids = PieceEncoder(content).encode_spaced(words)
    name = publish_file(spark, "lexicon", compile_lexicon(dict(zip(words, ids))))
    shared = spark.sparkContext.broadcast(content)  # the vocabulary file, a few MB at most

    def encoder() -> PieceEncoder:
        if name not in _encoders:
            _encoders.clear()
            _encoders[name] = PieceEncoder(shared.value, frequent=Lexicon(published_path(name)))
        return _encoders[name]

    return encoder
