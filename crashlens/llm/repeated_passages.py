"""Removing passages that occur more than once in a corpus, by longest previous factors.

A position's longest previous factor is its longest match with an earlier
position; its next factor is the same for later ones. Here only matches of at
least ``length`` bytes matter, so suffixes are put in order by a hash of their
first ``length`` bytes and then by position: suffixes that match are neighbours in
that order, and the previous and next smaller positions of one are found beside it.

Ordering every suffix of a large corpus would move many times its size. So
positions are first put in segments: all strings of ``length`` bytes whose
smallest short substring, by hash, is the same one (the anchor). Equal strings
have equal anchors. Where an anchor occurs once, nothing repeats; where all its
segments are equal, all of them repeat; only the few segments that agree in part
have their suffixes ordered one by one.

Strings count as equal if two hashes of 64 bits agree: that of the whole string and
that of a part of it. Very long texts are hashed in pieces that overlap by one string,
so hashing needs no more memory for them; the text itself is still held whole by a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.shared import join_spans, text_slices, written

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SUFFIXES_EACH = 1_000_000  # suffixes ordered at a time
SLICE_BYTES = 1_000_000  # hashing needs about a hundred times the memory of a slice


class RollingHash:
    """64-bit hashes of all substrings of a byte string, from sums over its prefixes."""

    letters = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)
    powers = np.ones(1, dtype=np.uint64)
    inverses = np.ones(1, dtype=np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self.powers) <= len(data):
            size = 1 << (len(data) + 1).bit_length()
            steps = np.full(size, BASE, dtype=np.uint64), np.full(size, INVERSE, dtype=np.uint64)
            RollingHash.powers, RollingHash.inverses = (np.cumprod(np.r_[np.uint64(1), s]) for s in steps)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.letters[data] * self.powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverses[start])

    def all_of(self, length: int) -> np.ndarray:
        count = len(self.sums) - length
        return _mixed((self.sums[length:] - self.sums[:-length]) * self.inverses[:count])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def segments(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The segments of joined texts that end at ``ends``.

    Returns the anchor's hash, the hash of the whole segment, the position of its
    first string and how many strings (consecutive starts) it has.
    """
    short = max(1, length // 2)
    width = length - short + 1
    none = (np.zeros(0, np.int64),) * 4
    if len(data) < length:
        return none
    rolling = RollingHash(data)
    hashes = rolling.all_of(short)
    bits = np.uint64(len(hashes).bit_length())
    # The position in the low bits picks the leftmost of equal hashes.
    ranked = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    padded = np.concatenate((ranked, np.full(-len(ranked) % width, 2**64 - 1, dtype=np.uint64))).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(data) - length + 1
    anchor = np.minimum(behind[:count], ahead[width - 1 : width - 1 + count]) & ((np.uint64(1) << bits) - np.uint64(1))
    starts = np.r_[0, ends[:-1]]
    inside = np.zeros(count + 1, dtype=np.int32)
    long_enough = ends - starts >= length
    np.add.at(inside, starts[long_enough], 1)
    np.add.at(inside, ends[long_enough] - length + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    change = np.r_[True, (anchor[1:] != anchor[:-1]) | ~inside[:-1]]
    change[starts[starts < count]] = True
    change |= ~inside
    edges = np.flatnonzero(change)
    sizes = np.diff(np.r_[edges, count])
    own = inside[edges]
    first, sizes = edges[own], sizes[own]
    whole = rolling.of(first, first + sizes + length - 1)
    return hashes[anchor[first].astype(np.int64)].view(np.int64), whole.view(np.int64), first, sizes


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    parts = [t.encode() for t in texts]
    ends = np.cumsum(np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)))
    return np.frombuffer(b"".join(parts), dtype=np.uint8), ends


def _pieces(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """The data of a slice; if it is one very long text, pieces in which each string of ``length`` bytes lies once."""
    for at in range(0, len(data), SLICE_BYTES):
        yield at, data[at : at + SLICE_BYTES + length - 1]


def find_segments(texts: DataFrame, length: int) -> DataFrame:
    """``anchor``, ``segment``, ``id``, ``start`` and ``strings`` of every segment of ``texts`` (``id``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, slice_texts in text_slices(batch, SLICE_BYTES):
                data, ends = _joined(slice_texts)
                for at, piece in _pieces(data, length):
                    piece_ends = ends if len(piece) == len(data) else np.array([len(piece)])
                    anchor, segment, first, sizes = segments(piece, piece_ends, length)
                    row = np.searchsorted(ends, first + at, side="right")
                    start = first + at - np.r_[0, ends][row]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor), pa.array(segment), ids.take(pa.array(row)), pa.array(start), pa.array(sizes)],
                        names=["anchor", "segment", "id", "start", "strings"],
                    )

    return texts.mapInArrow(run, "anchor long, segment long, id long, start long, strings long")


def mark_alike(candidates: DataFrame, length: int, keep_first: bool) -> tuple[DataFrame, DataFrame]:
    """(spans of segments that repeat as a whole, one segment of each kind that may repeat in part)."""
    place = F.struct("id", "start", "strings")
    same = ["anchor", "segment"]
    kinds = candidates.groupBy(*same).agg(
        F.min(place).alias("first"), F.count("*").alias("times"), F.first("mixed").alias("mixed")
    )
    kinds = written(kinds, "segments")
    repeated = candidates.join(kinds.where("times > 1").select(*same, "first"), same)
    if keep_first:
        repeated = repeated.where(place != F.col("first"))
    spans = repeated.select("id", "start", (F.col("start") + F.col("strings") + length - 1).alias("end"))
    partial = kinds.where("mixed").select("first.*")
    return spans, partial


def mark_partly_alike(texts: DataFrame, partial: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Spans of the strings of ``length`` bytes in the given segments that match another of them.

    Suffixes are first ordered within a slice of texts, and only the first of equal
    ones goes on to the task that owns its range of hashes. So a passage in very many
    texts sends one suffix per slice.
    """
    total = partial.agg(F.sum("strings")).first()[0] or 0
    parts = max(1, total // SUFFIXES_EACH)
    wanted = partial.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "strings"))).alias("spans"))

    def order_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for ids, slice_texts in text_slices(batch, SLICE_BYTES):
                data, ends = _joined(slice_texts)
                own = batch.column(2).slice(done, len(ids))
                done += len(ids)
                first, sizes = (own.flatten().field(k).to_numpy() for k in (0, 1))
                row = np.repeat(np.arange(len(ids)), own.value_lengths().to_numpy())
                begin = first + np.r_[0, ends][row]
                for at, piece in _pieces(data, length):
                    low, high = np.maximum(begin, at), np.minimum(begin + sizes, at + SLICE_BYTES)
                    inside = np.maximum(high - low, 0)
                    position = np.arange(inside.sum()) + np.repeat(low - np.cumsum(inside) + inside, inside)
                    text = np.repeat(row, inside)
                    rolling, here = RollingHash(piece), position - at
                    found = Suffixes(
                        rolling.of(here, here + length), rolling.of(here, here + length // 2),
                        ids.to_numpy()[text], position - np.r_[0, ends][text],
                    )
                    found, new, matched = _neighbours(found, keep_first)
                    rows = [(-1, b"", b"", found.doc[matched].tobytes(), found.start[matched].tobytes())]
                    found = found.only(new)
                    owner = (found.whole % np.uint64(parts)).astype(np.int64)
                    order = np.argsort(owner, kind="stable")
                    for group in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1):
                        if len(group):
                            rows.append((int(owner[group[0]]), *(c.tobytes() for c in found.only(group))))
                    columns = zip(zip(*rows), (pa.int64(), *[pa.binary()] * 4))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names=["owner", *Suffixes._fields])

    def order_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, size, limit = -1, [], 0, SUFFIXES_EACH
        for batch in batches:
            for owner, *columns in zip(*(c.to_pylist() for c in batch.columns)):
                if owner < 0:  # matched within their slice
                    yield _spans(*(np.frombuffer(c, np.int64) for c in columns[2:]), length)
                    continue
                if owner != current or size > limit:
                    kept, spans = _settled(held, length, keep_first)
                    yield spans
                    # Of a passage in very many slices only the first suffix is held on to.
                    held = [kept] if owner == current else []
                    size = len(kept.doc) if owner == current else 0
                    current, limit = owner, max(SUFFIXES_EACH, 2 * size)
                held.append(Suffixes(*(np.frombuffer(c, t) for c, t in zip(columns, SUFFIX_TYPES))))
                size += len(held[-1].doc)
        yield _settled(held, length, keep_first)[1]

    dealt = join_spans(texts, wanted, "inner").mapInArrow(
        order_slices, "owner long, whole binary, half binary, doc binary, start binary"
    )
    # Rows matched in their slice need no owner; they are spread like the others.
    spread = F.when(F.col("owner") < 0, F.xxhash64("doc")).otherwise(F.col("owner"))
    in_order = dealt.repartition(spread).sortWithinPartitions("owner")
    return in_order.mapInArrow(order_ranges, "id long, start long, end long")


class Suffixes(NamedTuple):
    """Suffixes by the hash of their first bytes, the hash of half of these, their text and where they start."""

    whole: np.ndarray
    half: np.ndarray
    doc: np.ndarray
    start: np.ndarray

    def only(self, which: np.ndarray) -> Suffixes:
        return Suffixes(*(column[which] for column in self))


SUFFIX_TYPES = (np.uint64, np.uint64, np.int64, np.int64)


def _neighbours(suffixes: Suffixes, keep_first: bool) -> tuple[Suffixes, np.ndarray, np.ndarray]:
    """Suffixes in order, which of them are the first of their kind, and which match a previous (or next) one."""
    suffixes = suffixes.only(np.lexsort((suffixes.start, suffixes.doc, suffixes.half, suffixes.whole)))
    whole, half = suffixes.whole, suffixes.half
    as_before = np.zeros(len(whole), dtype=bool)
    as_before[1:] = (whole[1:] == whole[:-1]) & (half[1:] == half[:-1])
    matched = as_before.copy()
    if not keep_first:
        matched[:-1] |= as_before[1:]
    return suffixes, ~as_before, matched


def _settled(held: list[Suffixes], length: int, keep_first: bool) -> tuple[Suffixes, pa.RecordBatch]:
    """The first suffix of each kind, and the spans of those that match."""
    columns = [np.concatenate(c) for c in zip(*held)] if held else [np.zeros(0, t) for t in SUFFIX_TYPES]
    suffixes, new, matched = _neighbours(Suffixes(*columns), keep_first)
    return suffixes.only(new), _spans(suffixes.doc[matched], suffixes.start[matched], length)


def _spans(doc: np.ndarray, start: np.ndarray, length: int) -> pa.RecordBatch:
    """Spans of ``length`` bytes, consecutive starts joined."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(doc)][: len(first)] - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[first]), pa.array(start[first]), pa.array(start[last] + length)], names=["id", "start", "end"]
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """``id`` and ``spans`` (sorted, apart from each other) from any ``id``, ``start``, ``end``."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            start, end = (lists.flatten().field(k).to_numpy() for k in (0, 1))
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            order = np.lexsort((start, row))
            row, start, end = row[order], start[order], end[order]
            # Far apart per row, so that one running maximum serves all rows.
            shift = row * (int(end.max(initial=0)) + 2)
            reach = np.maximum.accumulate(end + shift) if len(row) else end
            new = np.ones(len(row), dtype=bool)
            new[1:] = start[1:] + shift[1:] > reach[:-1]
            first = np.flatnonzero(new)
            last = np.r_[first[1:], len(row)][: len(first)] - 1
            merged = pa.StructArray.from_arrays(
                [pa.array(start[first]), pa.array((reach - shift)[last])], names=["start", "end"]
            )
            offsets = np.searchsorted(row[first], np.arange(len(lists) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), merged)], names=["id", "spans"]
            )

    grouped = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return grouped.mapInArrow(merge, "id long, spans array<struct<start: long, end: long>>")


def repeated_spans(texts: DataFrame, length: int = 200, keep_first: bool = True) -> DataFrame:
    """``id`` and ``spans``: the bytes of ``texts`` (``id``, ``text``) covered by repeated strings of ``length`` bytes.

    With ``keep_first`` the first occurrence, by id and position, is not covered.
    Texts without such strings have no row.
    """
    found = find_segments(texts, length)
    anchors = (
        found.groupBy("anchor")
        .agg(F.count("*").alias("times"), F.min("segment").alias("least"), F.max("segment").alias("most"))
        .where("times > 1")
        .select("anchor", (F.col("least") != F.col("most")).alias("mixed"))
    )
    # Written before the join, so that Spark can split an anchor with very many segments over tasks.
    candidates = written(found.join(written(anchors, "anchors"), "anchor"), "segments")
    whole, partial = mark_alike(candidates, length, keep_first)
    return merge_spans(whole.union(mark_partly_alike(texts, partial, length, keep_first)))


def number_texts(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give each different pair of ``id`` and ``text`` a number of its own, in order of id.

    Returns the texts with that number as ``id``, and the numbers with the id before, ``own``.
    """
    rows = texts.select(F.col("id").alias("own"), F.sha2("text", 256).alias("digest"), "text")
    pairs = written(rows.select("own", "digest").distinct(), "keys")
    in_order = pairs.repartitionByRange("own", "digest").sortWithinPartitions("own", "digest")
    keys = written(in_order.withColumn("id", F.monotonically_increasing_id()), "keys")
    other = keys.select("id", F.col("own").alias("_own"), F.col("digest").alias("_digest"))
    same = F.col("own").eqNullSafe(F.col("_own")) & (F.col("digest") == F.col("_digest"))
    return written(rows.join(other, same).select("id", "text"), "texts"), keys


def remove_repeated(
    docs: DataFrame, length: int = 200, keep_first: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """What is left of every text as UTF-8 bytes, one row per row of ``docs``.

    Returns the id, ``n_bytes`` (before), ``n_removed``, ``n_spans`` (removed runs) and
    ``kept`` (the remaining bytes; a cut may fall inside a character). A null text
    counts as empty. Matches never cross texts. Ids are integers; null is an id too.
    Different texts may share an id, and repeated rows with one id and text are copies
    of each other.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keys = None
    if texts.groupBy("id").count().where("id IS NULL OR count > 1").head(1):
        texts, keys = number_texts(texts)
    spans = repeated_spans(texts, length, keep_first)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for ids, slice_texts in text_slices(batch, SLICE_BYTES):
                own = batch.column(2).slice(done, len(ids)).to_pylist()
                done += len(ids)
                rows = []
                for text, removed in zip(slice_texts, own):
                    data, at, parts = text.encode(), 0, []
                    for span in removed or ():
                        parts.append(data[at : span["start"]])
                        at = span["end"]
                    kept = b"".join([*parts, data[at:]])
                    rows.append((len(data), len(data) - len(kept), len(removed or ()), kept))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(),) * 3 + (pa.binary(),))]
                yield pa.RecordBatch.from_arrays([ids, *columns], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    left = join_spans(texts, spans, "left").mapInArrow(
        cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    if keys is not None:
        left = left.join(keys.select("id", "own"), "id").drop("id").withColumnRenamed("own", "id")
    return left.select(F.col("id").alias(id_col), "n_bytes", "n_removed", "n_spans", "kept")
