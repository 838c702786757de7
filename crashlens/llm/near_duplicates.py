"""Near duplicates by SimHash fingerprints within a Hamming distance.

Candidates come from the general pigeonhole principle: the 64 bits are split
into parts, correlated bits together, and each part gets its own threshold such
that two fingerprints within the distance must agree within the threshold in at
least one part. How many parts there are and which thresholds they get follows from
the estimated number of rows and candidates. All candidates are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.shared import append_columns, free_name, map_texts, written
from crashlens.operators.components import connected_components

BITS = 64
SEED = 42
BLOCK = 20_000  # fingerprints of one bucket that are compared in one task at once
ALL_PAIRS = 64  # up to so many, every link of a bucket is returned; beyond, links that connect the same
ROW_COST, PAIR_COST = 1.0, 0.01  # relative costs of a shuffled row and of a compared pair


def fingerprint(text: str, words_each: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > words_each:
        starts, ends = starts[: len(words) - words_each + 1], ends[words_each - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())]
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], dtype="<u8").view(np.uint8)
        counts += np.unpackbits(part, bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words_each: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``fingerprint`` (long) of every whole text; null counts as empty."""
    return map_texts(
        docs,
        id_col,
        text_col,
        "fingerprint long",
        lambda texts: [pa.array([fingerprint(t, words_each) for t in texts], pa.int64())],
    )


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for each pair of bits, in how many both are set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy()
            for at in range(0, len(values), 1 << 16):
                bits = _bits(values[at : at + (1 << 16)]).astype(np.float32)
                both += bits.T @ bits
                total += len(bits)
        cells = np.concatenate(([total], both.ravel())).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], names=["cell", "n"])

    rows = prints.select("fingerprint").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    cells = np.zeros(1 + BITS * BITS)
    for row in rows.collect():  # 4,097 rows
        cells[row.cell] = row.n
    return int(cells[0]), cells[1:].reshape(BITS, BITS)


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(values, dtype="<i8").view(np.uint8), bitorder="little").reshape(-1, BITS)


def group_bits(total: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` of nearly equal width, the most correlated ones together."""
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    relation = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        width = BITS // parts + (k < BITS % parts)
        order = sorted(free)
        group = [max(order, key=lambda b: relation[b, order].sum())]
        free.discard(group[0])
        while len(group) < width:
            best = max(sorted(free), key=lambda b: relation[b, group].sum())
            group.append(best)
            free.discard(best)
        groups.append(sorted(group))
    return groups


def allocate(total: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The parts to look into, as (bits, threshold), with the least estimated cost.

    Thresholds t with sum(t + 1) = distance + 1 miss no pair within the distance;
    a part with t = -1 is skipped. The best thresholds for each number of parts
    come from dynamic programming over the parts.
    """
    share = np.diag(both) / max(total, 1)
    differ = 2 * share * (1 - share)  # how often a bit differs between two fingerprints
    best: tuple[float, list[tuple[list[int], int]]] | None = None
    for parts in range(1, distance + 2):
        groups = group_bits(total, both, parts)
        table: list[tuple[float, list[int]] | None] = [(0.0, [])] + [None] * (distance + 1)
        for group in groups:
            cost = [0.0] + [_cost(total, differ[group], t) for t in range(distance + 1)]
            table = [
                min((table[used - u][0] + cost[u], [*table[used - u][1], u - 1]) for u in range(used + 1) if table[used - u])
                if any(table[: used + 1])
                else None
                for used in range(distance + 2)
            ]
        cost, thresholds = table[distance + 1]
        if best is None or cost < best[0]:
            best = cost, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]
    return best[1]


def _cost(total: int, differ: np.ndarray, threshold: int) -> float:
    """Estimated cost of one part: the rows it sends and the pairs that meet in its buckets."""
    radius = -(-threshold // 2)
    chance = np.zeros(2 * radius + 2)
    chance[0] = 1.0
    for p in differ:  # the number of differing bits of a pair
        chance[1:] = chance[1:] * (1 - p) + chance[:-1] * p
        chance[0] *= 1 - p
    ball = sum(comb(len(differ), r) for r in range(radius + 1))
    return ROW_COST * total * ball + PAIR_COST * total * total / 2 * chance[: 2 * radius + 1].sum()


def probe_keys(prints: DataFrame, parts: list[tuple[list[int], int]]) -> DataFrame:
    """``part``, ``key`` and ``fingerprint``: the buckets each fingerprint looks into.

    Two values within a threshold have one within half of it, rounded up, in
    common, so each fingerprint goes to the values around its own up to there.
    """
    masks = []
    for number, (bits, threshold) in enumerate(parts):
        whole = sum(1 << b for b in bits)
        flips = [sum(1 << b for b in c) for r in range(-(-threshold // 2) + 1) for c in combinations(bits, r)]
        masks += [(number, _signed(whole), _signed(flip)) for flip in flips]
    numbers, wholes, flips = (np.array(x, dtype=np.int64) for x in zip(*masks))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, 1_000_000 // len(masks))
        for batch in batches:
            values = batch.column(0).to_numpy()
            for at in range(0, len(values), step):
                part = values[at : at + step]
                keys = (part[:, None] & wholes) ^ flips
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.tile(numbers, len(part)).astype(np.int32)),
                        pa.array(keys.ravel()),
                        pa.array(np.repeat(part, len(masks))),
                    ],
                    names=["part", "key", "fingerprint"],
                )

    return prints.select("fingerprint").mapInArrow(spread, "part int, key long, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def verified_links(keys: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints of one bucket that connect all within the distance.

    A bucket of more than ``BLOCK`` fingerprints is dealt in blocks, and every two
    blocks meet in a task, so no task grows with a bucket and no pair is missed.
    """
    # Written before the join, so that Spark can split a bucket that holds very many rows.
    sizes = written(keys.groupBy("part", "key").count().where("count > 1"), "buckets")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    cells = (
        keys.join(sizes.select("part", "key", blocks.alias("blocks")), ["part", "key"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64("part", "key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "fingerprint"
        )
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, prints = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            cell = np.concatenate((cell, batch.column(0).to_numpy()))
            prints = np.concatenate((prints, batch.column(1).to_numpy()))
            if len(cell) and cell[0] != cell[-1]:
                whole = np.searchsorted(cell, cell[-1])
                yield _as_links(*links_in_cells(cell[:whole], prints[:whole], distance))
                cell, prints = cell[whole:], prints[whole:]
        yield _as_links(*links_in_cells(cell, prints, distance))

    dealt = cells.repartition("cell").sortWithinPartitions("cell")
    return dealt.mapInArrow(compare, "a long, b long").distinct()


def _as_links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["a", "b"])


def bits_apart(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    """In how many bits signed 64-bit integers differ."""
    return np.bitwise_count((a ^ b).view(np.uint64))  # of a negative number, numpy counts the bits of its absolute value


def links_in_cells(cell: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within sorted cells: all in small cells, in large ones enough to connect the same."""
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]) if len(cell) else np.zeros(0, dtype=np.int64)
    sizes = np.diff(np.r_[starts, len(cell)])
    size_of = np.repeat(sizes, sizes)
    left, right = [], []
    small = size_of <= ALL_PAIRS
    own, value = cell[small], prints[small]
    for shift in range(1, min(ALL_PAIRS, len(own))):
        near = np.flatnonzero(own[shift:] == own[:-shift])
        if not len(near):
            break
        near = near[bits_apart(value[near], value[near + shift]) <= distance]
        left.append(value[near])
        right.append(value[near + shift])
    for start, size in zip(starts[sizes > ALL_PAIRS], sizes[sizes > ALL_PAIRS]):
        rest = np.unique(prints[start : start + size])
        while len(rest):
            frontier, rest = [rest[0]], rest[1:]
            while frontier and len(rest):
                at = frontier.pop()
                close = bits_apart(rest, at) <= distance
                found = rest[close]
                left.append(np.full(len(found), at))
                right.append(found)
                frontier += found.tolist()
                rest = rest[~close]
    none = [np.zeros(0, dtype=np.int64)]
    return np.concatenate(left or none), np.concatenate(right or none)


def linked_fingerprints(prints: DataFrame, distance: int, id_col: str) -> DataFrame:
    """Every different ``fingerprint`` with its smallest id, ``first_id``, and the ``component`` it is linked to."""
    texts = written(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "fingerprints")
    total, both = bit_statistics(texts)
    links = verified_links(probe_keys(texts, allocate(total, both, distance)), distance)
    linked = connected_components(links).withColumnRenamed("node", "fingerprint")
    return texts.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame, words_each: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The near-duplicate group of every document, one row per row of ``docs``.

    Returns the id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest id reachable over fingerprints that differ in at most ``distance``
    bits. Texts without words, null ones included, share the fingerprint zero and
    are linked like any others. Null ids never name a group unless it has no other.
    """
    prints = written(fingerprints(docs, words_each, id_col, text_col), "fingerprints")
    named = linked_fingerprints(prints, distance, id_col)
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = written(named.join(names, "component").select("fingerprint", "component_id"), "groups")
    return prints.join(groups, "fingerprint").select(
        F.col(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_first(
    docs: DataFrame, words_each: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row of ``docs`` per near-duplicate group, with its own columns: the one with the smallest id.

    Null ids come last. Ids may repeat: rows are told apart by id and fingerprint, and
    of different groups that share an id each keeps a row.
    """
    prints = written(fingerprints(docs, words_each, id_col, text_col), "fingerprints")
    place = F.struct(F.col("first_id").isNull().alias("no_id"), "first_id", "fingerprint")
    first = linked_fingerprints(prints, distance, id_col).groupBy("component").agg(F.min(place).alias("first"))
    keep, keep_print, own_print = (free_name(docs, name) for name in ("keep", "keep_print", "print"))
    kept = first.select(F.col("first.first_id").alias(keep), F.col("first.fingerprint").alias(keep_print))
    same_id = F.col(id_col).eqNullSafe(F.col(keep))
    if not prints.groupBy(id_col).count().where("count > 1").head(1):
        return docs.join(kept, same_id, "left_semi")
    rows = append_columns(
        docs, text_col, f"{own_print} long", lambda texts: [pa.array([fingerprint(t, words_each) for t in texts], pa.int64())]
    )
    rows = rows.join(kept, same_id & (F.col(own_print) == F.col(keep_print)), "left_semi")
    return rows.dropDuplicates([id_col, own_print]).drop(own_print)
