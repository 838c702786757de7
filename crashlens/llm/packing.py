"""Packing of tokenised documents into few sequences of a fixed number of tokens.

Only lengths matter for packing, and there are no more different lengths than
tokens in a sequence. So the plan is made from the histogram of lengths, as
patterns that repeat many times, and each task then finds the places of its own
pieces from their rank among the pieces of equal length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.bpe import PieceEncoder
from crashlens.llm.shared import text_slices, written

RANKED_AT_ONCE = 1_000
RANK_GROUPS = 10_000


def plan_patterns(histogram: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """Sequences as (lengths, number of such sequences), by best-two-fit.

    A sequence starts with the longest piece left and is filled with the longest
    that fits, again and again. If a gap is left, its smallest piece gives way to
    two others that fill the widened gap more tightly, when there are such.
    """
    left = Counter({length: n for length, n in histogram.items() if n})
    lengths = sorted(left)
    patterns = []
    while lengths:
        taken: Counter[int] = Counter()
        gap = size

        def longest(limit: int) -> int:
            """The longest length up to ``limit`` with a piece that is not taken, or 0."""
            at = bisect_right(lengths, limit) - 1
            while at >= 0 and left[lengths[at]] <= taken[lengths[at]]:
                at -= 1
            return lengths[at] if at >= 0 else 0

        while gap and (length := longest(gap)):
            taken[length] += 1
            gap -= length
        if gap and taken:
            smallest = min(taken)
            taken[smallest] -= 1
            room = gap + smallest
            best = (smallest, 0, 0)
            first = longest(room - 1)
            while first * 2 > best[0] and first:
                taken[first] += 1
                second = longest(min(first, room - first))
                taken[first] -= 1
                if second and first + second > best[0]:
                    best = (first + second, first, second)
                if best[0] == room:
                    break
                first = longest(first - 1)
            for length in best[1:] if best[1] else [smallest]:
                taken[length] += 1
        taken = +taken
        times = min(left[length] // n for length, n in taken.items())
        patterns.append((sorted(taken.elements(), reverse=True), times))
        for length, n in taken.items():
            left[length] -= n * times
            if not left[length]:
                lengths.remove(length)
    return patterns


class Places:
    """Finds the sequence and offset of a piece from its length and its rank in that length."""

    def __init__(self, patterns: list[tuple[list[int], int]]):
        runs: dict[int, list[tuple[int, int, int, list[int]]]] = {}
        ranks: Counter[int] = Counter()
        sequence = 0
        for lengths, times in patterns:
            offsets: dict[int, list[int]] = {}
            at = 0
            for length in lengths:
                offsets.setdefault(length, []).append(at)
                at += length
            for length, own in offsets.items():
                runs.setdefault(length, []).append((ranks[length], sequence, len(own), own))
                ranks[length] += times * len(own)
            sequence += times
        self.sequences = sequence
        self.first, self.base, self.each, self.slots = {}, {}, {}, {}
        for length, own in runs.items():
            self.first[length] = np.array([r[0] for r in own])
            self.base[length] = np.array([r[1] for r in own])
            self.each[length] = np.array([r[2] for r in own])
            widest = max(r[2] for r in own)
            self.slots[length] = np.array([r[3] + [0] * (widest - r[2]) for r in own])

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            run = np.searchsorted(self.first[length], ranks[rows], side="right") - 1
            within = ranks[rows] - self.first[length][run]
            each = self.each[length][run]
            sequence[rows] = self.base[length][run] + within // each
            offset[rows] = self.slots[length][run, within % each]
        return sequence, offset


_encoders: dict[int, PieceEncoder] = {}


def tokenised_pieces(
    docs: DataFrame, vocabulary: str, size: int, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The pieces of every document: its ids and ``end_id``, cut only where they pass ``size`` tokens.

    Columns: the id, ``piece`` from 0, ``start``, ``length`` and ``ids`` (little-endian
    unsigned 32-bit integers). A null or empty text is a piece of one token.
    """
    with open(vocabulary, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # the vocabulary file, a few MB at most
    key = id(shared)
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = PieceEncoder(shared.value)
        for batch in batches:
            for ids, texts in text_slices(batch):
                tokens = [x + end for x in _encoders[key].encode(texts)]
                cuts = [(k, n, x[at : at + 4 * size]) for k, x in enumerate(tokens) for n, at in enumerate(range(0, len(x), 4 * size))]
                rows, pieces, parts = zip(*cuts)
                number = np.array(pieces, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(rows)),
                        pa.array(number),
                        pa.array(number.astype(np.int64) * size),
                        pa.array([len(x) // 4 for x in parts], pa.int64()),
                        pa.array(parts, pa.binary()),
                    ],
                    names=["id", "piece", "start", "length", "ids"],
                )

    return source.mapInArrow(run, f"id {id_type}, piece int, start long, length long, ids binary").withColumnRenamed(
        "id", id_col
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the ids of pieces by their CRC-32."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def pack(pieces: DataFrame, size: int, id_col: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``length`` 1 to ``size``.

    Every piece gets a place; pieces of one sequence follow each other without
    gaps from offset 0. Other columns are kept. An empty input gives no rows.
    """
    spark = pieces.sparkSession
    pieces = written(pieces, "pieces")
    # At most ``size`` rows, one per length.
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = spark.sparkContext.broadcast(Places(plan_patterns(histogram, size)))
    # Ranks are counted in groups, so that a very common length is ranked by many tasks. There
    # are at most RANK_GROUPS groups more than lengths, so their table is small at any size.
    rows_each = max(RANKED_AT_ONCE, sum(histogram.values()) // RANK_GROUPS)
    groups = spark.createDataFrame(
        [(length, -(-n // rows_each)) for length, n in histogram.items()], "length long, _groups long"
    )
    order = [F.col(id_col), F.col("piece")]
    grouped = pieces.join(F.broadcast(groups), "length").withColumn(
        "_group", F.pmod(F.xxhash64(*order), F.col("_groups"))
    )
    before = (
        grouped.groupBy("length", "_group")
        .count()
        .withColumn("_before", F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count"))
        .drop("count")
    )
    ranked = (
        grouped.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order)) - 1)
        .join(F.broadcast(before), ["length", "_group"])
        .select(*pieces.columns, (F.col("_rank") + F.col("_before")).alias("_rank"))
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table(batch.columns[:-1], names=batch.schema.names[:-1])
            sequence, offset = places.value.find(
                batch.column(batch.schema.get_field_index("length")).to_numpy(), batch.column(batch.num_columns - 1).to_numpy()
            )
            table = table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
            yield from table.to_batches()

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")
