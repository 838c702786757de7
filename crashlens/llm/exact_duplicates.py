"""Exact duplicates of texts through an extendible-hash index kept on shared files.

The index has one entry for each different text. A text's 64-bit hash is its
key; the leading bits of the key choose a bucket through a directory that
doubles where a bucket would hold too many entries. Each bucket is a range of
keys, written by one task. Texts with equal keys are chained under the key and
told apart by comparing the whole texts. Everything runs as DataFrame
expressions, and copies are combined where they are read, so a text repeated by
a third of all rows reaches the shuffle once per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.shared import free_name, written

WHITE_SPACE = " \t\n\v\f\r"
BUCKET_ENTRIES = 200_000
MOST_BITS = 12


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        out = F.replace(out, F.lit(character), F.lit(""))
    return out


def distinct_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One entry per different text: ``key``, ``text_sha256``, ``keep_id`` and ``group_size``.

    Grouping by the text itself compares its bytes, so colliding keys stay apart.
    """
    text = F.col(text_col)
    rows = docs.select(
        F.xxhash64(normalised(text)).alias("key"),
        normalised(text).alias("bytes"),
        # The longest original text first, then the smallest id, a null id last.
        F.struct(
            (-F.char_length(F.coalesce(text, F.lit("")))).alias("length"),
            F.col(id_col).isNull().alias("no_id"),
            F.col(id_col).alias("id"),
        ).alias("rank"),
    )
    groups = rows.groupBy("key", "bytes").agg(F.min("rank").alias("best"), F.count("*").alias("group_size"))
    return groups.select("key", F.sha2("bytes", 256).alias("text_sha256"), F.col("best.id").alias("keep_id"), "group_size")


def directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES, most_bits: int = MOST_BITS) -> DataFrame:
    """For every cell (first ``most_bits`` bits of a key), the bucket that owns it and its depth in bits.

    A bucket starts with all keys and is split in two, again and again, while it
    holds more than ``bucket_entries``. At most 2 ** ``most_bits`` rows.
    """
    cells = entries.groupBy(F.expr(f"shiftrightunsigned(key, {64 - most_bits})").alias("cell")).count()
    depths = cells.select("cell", "count", F.explode(F.sequence(F.lit(0), F.lit(most_bits))).alias("depth"))
    prefixes = depths.withColumn("bucket", F.expr(f"shiftright(cell, {most_bits} - depth)"))
    fitting = (
        prefixes.groupBy("depth", "bucket")
        .agg(F.sum("count").alias("entries"), F.collect_list("cell").alias("cells"))
        .where((F.col("entries") <= bucket_entries) | (F.col("depth") == most_bits))
    )
    owners = fitting.select(F.explode("cells").alias("cell"), F.struct("depth", "bucket").alias("owner"))
    return owners.groupBy("cell").agg(F.min("owner").alias("owner")).select("cell", "owner.*")


def build_index(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_entries: int = BUCKET_ENTRIES
) -> DataFrame:
    """Write the index of all texts to the shared folder, bucket by bucket, and return it.

    Columns: ``depth`` and ``bucket`` (the owner of the key), ``key``,
    ``text_sha256``, ``keep_id`` and ``group_size``.
    """
    entries = written(distinct_texts(docs, id_col, text_col), "texts")
    owners = F.broadcast(directory(entries, bucket_entries))  # at most 2 ** MOST_BITS rows
    placed = entries.withColumn("cell", F.expr(f"shiftrightunsigned(key, {64 - MOST_BITS})")).join(owners, "cell")
    in_ranges = placed.repartitionByRange("cell", "key").sortWithinPartitions("cell", "key")
    return written(in_ranges.select("depth", "bucket", *entries.columns), "index")


def look_up(docs: DataFrame, index: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of every row of ``docs``, one row each.

    Returns the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Texts are
    equal when they are the same without white space; null counts as empty. Of
    equal texts the longest original stays, then the smallest id. Rows that
    repeat the kept id with its text are the same document, and are all marked
    as kept. Other columns of ``docs`` are not read.
    """
    text = normalised(F.col(text_col))
    rows = docs.select(
        F.col(id_col).alias("_id"), F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("text_sha256")
    )
    found = rows.join(index.select("key", "text_sha256", "keep_id", "group_size"), ["key", "text_sha256"])
    return found.select(
        F.col("_id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def find_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index all texts and look every row up; see ``look_up`` for the columns."""
    return look_up(docs, build_index(docs, id_col, text_col), id_col, text_col)


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns; repeated rows of one id stay once."""
    key, sha, keep = (free_name(docs, name) for name in ("key", "sha", "keep"))
    index = build_index(docs, id_col, text_col).select(
        F.col("key").alias(key), F.col("text_sha256").alias(sha), F.col("keep_id").alias(keep)
    )
    text = normalised(F.col(text_col))
    rows = docs.withColumns({key: F.xxhash64(text), sha: F.sha2(text, 256)})
    kept = rows.join(index, [key, sha]).where(F.col(id_col).eqNullSafe(F.col(keep)))
    if docs.groupBy(id_col).count().where("count > 1").head(1):
        kept = kept.dropDuplicates([id_col, sha])
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])
