"""Judging URLs by host and path rules through exact Bloom filter cascades.

A Bloom filter alone lets some unlisted keys through. But all keys that will
ever be asked for are known: they come from the URLs at hand. So a second filter
holds the unlisted keys that pass the first, a third the listed keys that pass
the second, and so on until none is left. The cascade then answers exactly for every
key of the corpus, from a few bits per listed key and without a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.shared import publish_file, published_path, written

BITS_PER_KEY = 10
PROBES = 5
BLOCK_BITS = 1 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Fits the host, its subdomains and every path that starts with ``path``."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, verdict: str, text: str) -> "Rule":
        host, slash, path = text.partition("/")
        return cls(verdict, host.lower(), slash + path)


@dataclass(frozen=True)
class Cascade:
    """Where the levels of a cascade lie in its published file: (first byte, bits) each."""

    name: str
    levels: tuple[tuple[int, int], ...]
    depth: int = 0  # of the first level; each depth hashes in its own way

    def holds(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether keys, given by their two hashes, are listed. Right for every key of the universe."""
        data = _mapped(self.name)
        listed = np.zeros(len(first), dtype=bool)
        asked = np.arange(len(first))
        for depth, (start, bits) in enumerate(self.levels):
            passed = np.ones(len(asked), dtype=bool)
            for places in _probes(first[asked], second[asked], bits, self.depth + depth):
                passed &= data[start + (places >> 3)] >> (places & 7).astype(np.uint8) & 1 == 1
            listed[asked[~passed]] = depth % 2 == 1
            asked = asked[passed]
        listed[asked] = len(self.levels) % 2 == 1
        return listed


_files: dict[str, np.ndarray] = {}


def _mapped(name: str) -> np.ndarray:
    if name not in _files:
        if len(_files) > 16:
            _files.clear()
        _files[name] = np.memmap(published_path(name), dtype=np.uint8, mode="r").view(np.ndarray)
    return _files[name]


def _probes(first: np.ndarray, second: np.ndarray, bits: int, depth: int) -> list[np.ndarray]:
    a = (first.view(np.uint64) ^ np.uint64(depth)) * np.uint64(0x9E3779B97F4A7C15)
    a, b = a ^ (a >> np.uint64(29)), second.view(np.uint64) | np.uint64(1)
    return [((a + np.uint64(k) * b) % np.uint64(bits)).astype(np.int64) for k in range(PROBES)]


def hashes(key: Column) -> tuple[Column, Column]:
    """Two independent 64-bit hashes that stand for a key."""
    return F.xxhash64(key).alias("first"), F.xxhash64(key, F.lit("second")).alias("second")


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """The cascade for the keys of ``listed`` among those of ``universe`` (both: one column, ``key``).

    Every level is filled by tasks that own blocks of its bits; blocks are gathered
    one at a time.
    """
    spark = listed.sparkSession
    own = written(listed.distinct().select(*hashes(F.col("key"))), "keys")
    other = written(universe.select(*hashes(F.col("key"))).distinct().join(own, ["first", "second"], "left_anti"), "keys")
    levels, content, size = [], [], 0
    inside, outside = own, other
    while count := inside.count():
        bits = -(-count * BITS_PER_KEY // 1024) * 1024
        data = _fill(inside, bits, len(levels))
        level = Cascade(publish_file(spark, "filter", data), ((0, bits),), depth=len(levels))
        content.append(data)
        levels.append((size, bits))
        size += len(data)
        passing = outside.mapInArrow(_passing(level), "first long, second long")
        inside, outside = written(passing, "keys"), inside
    return Cascade(publish_file(spark, "cascade", b"".join(content) or b"\0"), tuple(levels))


def _passing(level: Cascade):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(level.holds(*(c.to_numpy() for c in batch.columns))))

    return run


def _fill(keys: DataFrame, bits: int, depth: int) -> bytes:
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(np.concatenate(_probes(*(c.to_numpy() for c in batch.columns), bits, depth)))
            yield pa.RecordBatch.from_arrays([pa.array(at // BLOCK_BITS), pa.array(at % BLOCK_BITS)], names=["block", "bit"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled: dict[int, np.ndarray] = {}
        for batch in batches:
            block, bit = (c.to_numpy() for c in batch.columns)
            for b in np.unique(block).tolist():
                filled.setdefault(b, np.zeros(BLOCK_BITS, dtype=np.uint8))[bit[block == b]] = 1
        packed = [np.packbits(v, bitorder="little").tobytes() for v in filled.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(filled), pa.int64()), pa.array(packed, pa.binary())], names=["block", "bytes"])

    out = bytearray(-(-bits // BLOCK_BITS) * BLOCK_BITS // 8)
    rows = keys.mapInArrow(places, "block long, bit long").repartition("block").mapInArrow(blocks, "block long, bytes binary")
    for row in rows.toLocalIterator():
        out[row.block * BLOCK_BITS // 8 : (row.block + 1) * BLOCK_BITS // 8] = row.bytes
    return bytes(out[: bits // 8])


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def candidate_keys(rules: list[Rule]) -> Column:
    """The keys under which a rule could fit a row's ``host`` and ``path``, longest first.

    Only the shapes that occur among the rules are asked for: so many last labels
    of the host with so many first characters of the path.
    """
    shapes = sorted({(rule.host.count(".") + 1, len(rule.path)) for rule in rules}, reverse=True)
    keys = [
        F.when(
            (F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= length),
            F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)),
        )
        for labels, length in shapes
    ]
    return F.array_sort(
        F.array_distinct(F.array_compact(F.array(*keys))),
        lambda a, b: F.length(b) - F.length(a),
    )


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``host``, ``path``, the longest fitting ``rule`` and the ``verdict`` for every URL, one row per row of ``pages``.

    A URL without a fitting rule is blocked if its host is listed: more of the host's
    pages were blocked by rules than allowed. All others are allowed. A null URL, or one
    without ``://``, has an empty host and path and is allowed.
    """
    url = F.col(url_col)
    parsed = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    asked = written(parsed.withColumn("keys", candidate_keys(rules)), "urls")
    universe = asked.select(F.explode("keys").alias("key")).distinct()
    lists = {
        verdict: build_cascade(_keys(pages.sparkSession, [r for r in rules if r.verdict == verdict]), universe)
        for verdict in ("allow", "block")
    }
    ruled = written(_look_up(asked, lists), "urls")
    balance = F.sum(F.when(F.col("verdict") == "block", 1).when(F.col("verdict") == "allow", -1))
    hosts = ruled.groupBy("host").agg(balance.alias("balance"))
    blocked = build_cascade(
        hosts.where("balance > 0").select(F.col("host").alias("key")), hosts.select(F.col("host").alias("key"))
    )
    by_host = _look_up(
        ruled.select("id", "host", "path", F.array("host").alias("keys"), "rule", "verdict"), {"block": blocked}, "own"
    )
    verdict = F.coalesce("verdict", "own_verdict", F.lit("allow"))
    return by_host.select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"))


def _keys(spark: SparkSession, rules: list[Rule]) -> DataFrame:
    return spark.createDataFrame([(rule.host + rule.path,) for rule in rules], "key string")


def _look_up(urls: DataFrame, lists: dict[str, Cascade], prefix: str = "") -> DataFrame:
    """Add the first of ``keys`` that is on a list, and the name of that list."""
    names = [f"{prefix}_{n}".lstrip("_") for n in ("rule", "verdict")]
    hashed = urls.withColumn("hashed", F.transform("keys", lambda k: F.struct(*hashes(k))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, pairs = batch.column(batch.schema.get_field_index("keys")), batch.column(batch.num_columns - 1).flatten()
            first, second = (pairs.field(k).to_numpy() for k in (0, 1))
            row = np.repeat(np.arange(len(keys)), keys.value_lengths().fill_null(0).to_numpy())
            rule, verdict = np.full(len(keys), -1), np.full(len(keys), -1)
            for number, cascade in enumerate(lists.values()):
                for at in np.flatnonzero(cascade.holds(first, second))[::-1].tolist():
                    if rule[row[at]] < 0 or at <= rule[row[at]]:
                        rule[row[at]], verdict[row[at]] = at, number
            columns = [
                keys.flatten().take(pa.array(rule, mask=rule < 0)),
                pa.array(list(lists)).take(pa.array(verdict, mask=verdict < 0)),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=[*batch.schema.names[:-1], *names])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in urls.schema)
    return hashed.mapInArrow(run, f"{fields}, {names[0]} string, {names[1]} string").drop("keys")
