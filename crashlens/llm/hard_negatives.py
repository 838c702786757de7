"""Hard negatives for contrastive training: rows of other labels that score close to an anchor's positives.

Vectors are laid along a Hilbert curve over their most spread components and cut into
blocks. Each block has a zone map: the least and greatest value of every component.
Interval arithmetic on the zone maps bounds what any row of a block can score with an
anchor, and only blocks that can hold a wanted row are read for it. The number of
blocks is bounded, so all zone maps together stay small; blocks grow with the data.

Components are scaled and rounded down to whole numbers, so that scores are exact.
Rows without an id, a label or a vector, and vectors that are empty or have a null or
non-finite component, take no part. A shorter vector counts as one with zeros at its end. Of
rows that share an id, the one with the smallest label and vector counts. Scores
beyond 64 bits are given as the nearest 64-bit number.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.shared import pack_arrays, unpack_arrays, written

BLOCK_ROWS = 4096
MOST_BLOCKS = 1 << 14
ZONE_BYTES = 64 << 20  # the most that all zone maps together may take
GROUP_ROWS = 512  # anchors that choose their blocks together
AXES, AXIS_BITS = 8, 7
LEAST, GREATEST = -(1 << 63), (1 << 63) - 1


class Layout(NamedTuple):
    """What all tasks need to know of the vectors."""

    width: int
    rows: int
    largest: float  # of all components, without sign
    axes: list[int]
    centres: np.ndarray
    spreads: np.ndarray
    scale: float

    @property
    def kind(self) -> str:
        """The smallest type that holds every component exactly."""
        return "<i2" if self.largest < 1 << 15 else "<i4" if self.largest < 1 << 31 else "<f8"

    @property
    def exact(self) -> bool:
        """Whether sums of products are exact in floating point."""
        return self.width * self.largest**2 < 1 << 53


def whole_numbers(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """The scaled components, rounded down, one row per vector."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    return out


def usable(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, anchors: Column) -> DataFrame:
    """``id``, ``label``, ``vector`` and ``anchor`` of the rows that take part, one per id."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
    ).where(F.expr("id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0") & F.forall("vector", finite))
    if rows.groupBy("id").count().where("count > 1").head(1):
        best = F.min(F.struct("label", "vector", "anchor")).alias("row")
        rows = rows.groupBy("id").agg(best).select("id", "row.*")
    return rows


def survey(rows: DataFrame, scale: float) -> Layout:
    """Width, size and spread of the vectors; one row per component reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(0)
            width = int(np.diff(vectors.offsets.to_numpy()).max(initial=0))
            values = whole_numbers(vectors, width, scale)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(width)),
                    pa.array(np.full(width, len(values))),
                    pa.array(values.sum(axis=0)),
                    pa.array((values**2).sum(axis=0)),
                    pa.array(np.abs(values).max(axis=0, initial=0)),
                ],
                names=["axis", "n", "total", "squares", "largest"],
            )

    parts = rows.select("vector").mapInArrow(run, "axis long, n long, total double, squares double, largest double")
    sums = [F.sum(c).alias(c) for c in ("n", "total", "squares")]
    found = parts.groupBy("axis").agg(*sums, F.max("largest").alias("largest")).orderBy("axis").collect()
    n, total, squares = (np.array([row[c] for row in found], dtype=float) for c in ("n", "total", "squares"))
    centres = total / np.maximum(n, 1)
    spreads = np.sqrt(np.maximum(squares / np.maximum(n, 1) - centres**2, 0))
    axes = sorted(np.argsort(-spreads, kind="stable")[:AXES].tolist())
    return Layout(
        len(found), int(n.max(initial=0)), max((row.largest for row in found), default=0.0), axes, centres[axes],
        np.maximum(spreads[axes], 1e-9), scale,
    )


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """The position of each row of small whole numbers on the Hilbert curve through all of them."""
    x = [column.astype(np.int64) for column in cells.T]
    for at in range(bits - 1, 0, -1):
        low = (1 << at) - 1
        for k in range(len(x)):
            turned = (x[k] >> at & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ x[k]) & low)
            x[0] = np.where(turned, x[0] ^ low, x[0] ^ swap)
            x[k] = x[k] ^ swap if k else x[0]
    for k in range(1, len(x)):
        x[k] = x[k] ^ x[k - 1]
    flip = np.zeros(len(cells), dtype=np.int64)
    for at in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> at & 1, (1 << at) - 1, 0)
    place = np.zeros(len(cells), dtype=np.int64)
    for at in range(bits - 1, -1, -1):
        for column in x:
            place = place << 1 | (column ^ flip) >> at & 1
    return place


def along_curve(rows: DataFrame, layout: Layout) -> DataFrame:
    """``rows`` with their ``place`` on the curve and the whole-number ``vector`` as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = whole_numbers(batch.column("vector"), layout.width, layout.scale)
            steps = (values[:, layout.axes] - layout.centres) / layout.spreads
            cells = np.clip((steps + 2.5) / 5 * (1 << AXIS_BITS), 0, (1 << AXIS_BITS) - 1).astype(np.int64)
            data = values.astype(layout.kind)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("label"),
                    batch.column("anchor"),
                    pa.array(hilbert_places(cells, AXIS_BITS)),
                    pa.array([row.tobytes() for row in data], pa.binary()),
                ],
                names=["id", "label", "anchor", "place", "vector"],
            )

    placed = rows.mapInArrow(run, "id long, label long, anchor boolean, place long, vector binary")
    return written(placed, "vectors")


def _matrix(vectors: pa.Array, layout: Layout) -> np.ndarray:
    data = b"".join(vectors.to_pylist())
    return np.frombuffer(data, dtype=layout.kind).reshape(len(vectors), layout.width)


def in_blocks(placed: DataFrame, layout: Layout) -> DataFrame:
    """The rows as blocks along the curve: ``block``, ``low``, ``high``, ``labels`` and the packed ``rows``.

    ``labels`` holds the only label of a block, or is empty if it has several.
    """
    size = max(BLOCK_ROWS, -(-layout.rows // min(MOST_BLOCKS, max(1, ZONE_BYTES // (16 * layout.width + 32)))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            while sum(map(len, held)) >= size:
                table = pa.Table.from_batches(held).combine_chunks()
                yield pack(table.slice(0, size))
                held = table.slice(size).to_batches()
        if sum(map(len, held)):
            yield pack(pa.Table.from_batches(held))

    def pack(table: pa.Table) -> pa.RecordBatch:
        table = table.sort_by("id")  # of equal scores the smaller id comes first
        ids, labels = (table.column(c).to_numpy() for c in ("id", "label"))
        vectors = _matrix(table.column("vector"), layout)
        content = pack_arrays({"ids": ids, "labels": labels, "vectors": vectors.ravel()})
        several = (labels != labels[0]).any()
        return pa.RecordBatch.from_arrays(
            [
                pa.array([vectors.min(axis=0).astype("<f8").tobytes()]),
                pa.array([vectors.max(axis=0).astype("<f8").tobytes()]),
                pa.array([[] if several else [int(labels[0])]], pa.list_(pa.int64())),
                pa.array([content]),
            ],
            names=["low", "high", "labels", "rows"],
        )

    # Rows with one vector share a place; their ids keep them from meeting in one task.
    ordered = placed.select("place", "id", "label", "vector").repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    blocks = ordered.mapInArrow(run, "low binary, high binary, labels array<long>, rows binary")
    return written(blocks.select(F.monotonically_increasing_id().alias("block"), "*"), "blocks")


class Zones(NamedTuple):
    """The zone maps of all blocks; their size is bounded by ``ZONE_BYTES``, plus a block per task."""

    blocks: np.ndarray
    low: np.ndarray
    high: np.ndarray
    single: np.ndarray  # whether a block has one label only
    label: np.ndarray

    @classmethod
    def of(cls, blocks: DataFrame, layout: Layout) -> Zones:
        rows = blocks.select("block", "low", "high", "labels").orderBy("block").collect()
        bounds = lambda name: np.frombuffer(b"".join(bytes(r[name]) for r in rows), "<f8").reshape(len(rows), layout.width)
        return cls(
            np.array([r.block for r in rows], dtype=np.int64),
            bounds("low"),
            bounds("high"),
            np.array([len(r.labels) == 1 for r in rows], dtype=bool),
            np.array([r.labels[0] if r.labels else 0 for r in rows], dtype=np.int64),
        )


def products(a: np.ndarray, b: np.ndarray, exact: bool) -> np.ndarray:
    """All inner products of whole-number vectors, exactly."""
    if exact:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    whole = lambda x: np.array([[int(v) for v in row] for row in x], dtype=object).reshape(x.shape)
    return np.clip(whole(a).dot(whole(b).T), LEAST, GREATEST).astype(np.int64)


def bounds(anchors: np.ndarray, zones: Zones, exact: bool) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score of each anchor with any row of each block."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    if exact:
        return (
            products(up, zones.low, True) + products(down, zones.high, True),
            products(up, zones.high, True) + products(down, zones.low, True),
        )
    signs = np.hstack((up, down))
    return (
        products(signs, np.hstack((zones.low, zones.high)), False),
        products(signs, np.hstack((zones.high, zones.low)), False),
    )


class Requests(NamedTuple):
    """Anchors with the windows of scores they look for: arrays of one row per anchor, one column per window."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    names: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def pack(self) -> bytes:
        return pack_arrays({name: part.ravel() for name, part in self._asdict().items()})

    @classmethod
    def unpack(cls, data: pa.BinaryScalar) -> Requests:
        parts = unpack_arrays(np.frombuffer(data.as_buffer(), dtype=np.uint8))
        n = len(parts["ids"])
        return cls(**{name: part if name in ("ids", "labels") else part.reshape(n, -1) for name, part in parts.items()})

    def take(self, chosen: np.ndarray) -> Requests:
        return Requests(*(part[chosen] for part in self))


def wanted(requests: Requests, ids: np.ndarray, labels: np.ndarray, same_label: bool) -> np.ndarray:
    """Which rows may be an answer to which anchor."""
    return ((requests.labels[:, None] == labels) == same_label) & (requests.ids[:, None] != ids)


def best_in_window(scores: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, most: int) -> np.ndarray:
    """Where ``scores`` are the ``most`` greatest of their row within its window; of equal ones the first."""
    allowed = allowed & (scores >= low[:, None]) & (scores <= high[:, None])
    if scores.shape[1] <= most:
        return allowed
    kept = np.where(allowed, scores, LEAST)
    limit = np.partition(kept, -most, axis=1)[:, [-most]]
    above = kept > limit
    equal = allowed & (kept == limit)
    return above | equal & (equal.cumsum(axis=1) <= most - above.sum(axis=1)[:, None])


def search(anchors: DataFrame, blocks: DataFrame, zones: Zones, layout: Layout, same_label: bool, most: int) -> DataFrame:
    """The ``most`` best rows for every window of every anchor: ``anchor``, ``name``, ``rank``, ``id``, ``score``.

    ``anchors`` has ``id``, ``label``, ``place``, ``vector`` and the arrays ``names``, ``low`` and ``high``.
    Equal scores go to the smaller id.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), GROUP_ROWS):
                group = requested(batch.slice(start, GROUP_ROWS), layout)
                # Anchors are rows as well: the best among neighbours are a first limit for all others.
                near = products(group.vectors, group.vectors, layout.exact)
                allowed = wanted(group, group.ids, group.labels, same_label)
                for k in range(group.low.shape[1]):
                    found = best_in_window(near, allowed, group.low[:, k], group.high[:, k], most)
                    enough = found.sum(axis=1) >= most
                    worst = np.where(found, near, GREATEST).min(axis=1)
                    group.low[enough, k] = np.maximum(group.low[enough, k], worst[enough])
                least, greatest = bounds(group.vectors.astype(float), zones, layout.exact)
                alone = zones.single & (zones.label == group.labels[:, None])
                may = alone | ~zones.single if same_label else ~alone
                hit = np.zeros_like(may)
                for k in range(group.low.shape[1]):
                    hit |= (greatest >= group.low[:, [k]]) & (least <= group.high[:, [k]])
                hit &= may
                for block in np.flatnonzero(hit.any(axis=0)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([zones.blocks[block]]), pa.array([group.take(hit[:, block]).pack()])],
                        names=["block", "requests"],
                    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = labels = vectors = None
        for batch in batches:
            for rows, requests in zip(batch.column("rows"), batch.column("requests")):
                if rows.is_valid:  # a block comes before its requests
                    parts = unpack_arrays(np.frombuffer(bytes(rows.as_buffer()), dtype=np.uint8))
                    ids, labels, vectors = parts["ids"], parts["labels"], parts["vectors"].reshape(-1, layout.width)
                else:
                    yield answers(Requests.unpack(requests), ids, labels, vectors)

    def answers(asked: Requests, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        scores = products(asked.vectors, vectors, layout.exact)
        allowed = wanted(asked, ids, labels, same_label)
        parts = []
        for k in range(asked.low.shape[1]):
            row, at = np.nonzero(best_in_window(scores, allowed, asked.low[:, k], asked.high[:, k], most))
            parts.append((asked.ids[row], asked.names[row, k], ids[at], scores[row, at]))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(c)) for c in zip(*parts)], names=["anchor", "name", "id", "score"]
        )

    grouped = anchors.repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    chosen = grouped.mapInArrow(choose, "block long, requests binary")
    both = blocks.select("block", "rows", F.lit(None).cast("binary").alias("requests")).unionByName(
        chosen.select("block", F.lit(None).cast("binary").alias("rows"), "requests")
    )
    dealt = both.repartition(max(1, len(zones.blocks)), "block").sortWithinPartitions("block", F.col("rows").isNull())
    found = dealt.mapInArrow(read, "anchor long, name long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "name").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def requested(batch: pa.RecordBatch, layout: Layout) -> Requests:
    """A batch of anchors as arrays; missing windows are empty ones."""
    windows = [batch.column(c).to_pylist() for c in ("names", "low", "high")]
    width = max(map(len, windows[0]))
    filled = [
        np.array([row + [empty] * (width - len(row)) for row in column], dtype=np.int64)
        for column, empty in zip(windows, (0, GREATEST, LEAST))
    ]
    ids, labels = (batch.column(c).to_numpy() for c in ("id", "label"))
    return Requests(ids, labels, _matrix(batch.column("vector"), layout), *filled)


def mine(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: float = 256.0,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """Hard negatives of the rows for which ``anchors`` is true.

    An anchor's positives are the ``positives`` best-scoring other rows of its label. For
    each, the ``negatives`` best rows of other labels follow whose score lies between
    ``least_percent`` and ``most_percent`` of the positive's. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    Equal scores go to the smaller id; a positive without such rows gives none.
    """
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    rows = usable(vectors, id_col, label_col, vector_col, anchors)
    layout = survey(rows, scale)
    if not layout.width:
        return vectors.sparkSession.createDataFrame([], schema)
    placed = along_curve(rows, layout)
    blocks = in_blocks(placed, layout)
    zones = Zones.of(blocks, layout)
    asking = placed.where("anchor").drop("anchor")
    whole = asking.selectExpr("*", "array(0L) AS names", f"array({LEAST + 1}L) AS low", f"array({GREATEST}L) AS high")
    found = search(whole, blocks, zones, layout, same_label=True, most=positives)
    close = written(found.select("anchor", F.col("id").alias("positive"), F.col("score").alias("close")), "positives")
    share = lambda percent, more: f"CAST((CAST(close AS DECIMAL(20,0)) * {percent} + {more}) div 100 AS BIGINT)"
    windows = close.where("close >= 0").selectExpr(
        "anchor AS id", f"struct(positive AS name, {share(least_percent, 99)} AS low, {share(most_percent, 0)} AS high) AS w"
    )
    windows = windows.groupBy("id").agg(F.collect_list("w").alias("w"))  # at most ``positives`` each
    asking = asking.join(windows, "id").selectExpr("id", "label", "place", "vector", "w.name AS names", "w.low AS low", "w.high AS high")
    found = search(asking, blocks, zones, layout, same_label=False, most=negatives)
    return found.join(close.withColumnRenamed("positive", "name"), ["anchor", "name"]).select(
        F.col("anchor").alias("anchor_id"),
        F.col("name").alias("positive_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"),
        F.col("close").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
