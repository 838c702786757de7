"""Helpers shared by the corpus operators: tables, text batches, written intermediates, model files."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import workspace

# Text is handed to the per-batch code in slices of about this many bytes, so that
# one very long text or a batch of many long ones never needs memory for a whole partition.
SLICE_BYTES = 4_000_000
BROADCAST_BYTES = 64 << 20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def written(df: DataFrame, purpose: str, by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: cuts lineage, survives lost executors.

    With ``by``, rows lie in a folder per value of these columns, and only those asked for are read.
    """
    path = workspace.fresh_dir(df.sparkSession, purpose)
    df.write.partitionBy(*by or []).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one, that is no column of ``df`` in upper or lower case."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def map_texts(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    schema: str,
    function: Callable[[list[str]], list[np.ndarray | list]],
) -> DataFrame:
    """Apply ``function`` to slices of texts; it returns the columns of ``schema`` after the id.

    A null text reaches the function as an empty string. Only the two named
    columns are read, so other columns of ``docs`` may have any names.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    fields = [part.strip().split(" ") for part in schema.split(",")]
    names = [id_col, *(name for name, _ in fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in text_slices(batch):
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c) for c in function(texts))], names=names)

    return source.mapInArrow(run, f"`{id_col}` {id_type}, {schema}")


def append_columns(docs: DataFrame, text_col: str, schema: str, function: Callable[[list[str]], list]) -> DataFrame:
    """Add the columns of ``schema``, computed from slices of texts, to whole rows.

    Rows need no id this way: nulls and repeated rows pass as they are. A null text
    reaches ``function`` as an empty string. The new names must be free.
    """
    at = docs.columns.index(text_col)
    names = docs.columns + [part.strip().split(" ")[0] for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(at), "")
            done = 0
            for part, values in text_slices(pa.RecordBatch.from_arrays([texts, texts], names=["id", "text"])):
                rows = batch.slice(done, len(part))
                done += len(part)
                yield pa.RecordBatch.from_arrays([*rows.columns, *(pa.array(c) for c in function(values))], names=names)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, {schema}")


def text_slices(batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.Array, list[str]]]:
    """The (ids, texts) of a two-column batch in slices of bounded size."""
    ids, texts = batch.column(0), batch.column(1)
    if not len(ids):
        return
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ids):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + slice_bytes, side="right")))
        yield ids.slice(start, stop - start), texts.slice(start, stop - start).to_pylist()
        start = stop


def join_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join ``texts`` (``id``, ``text``) with lists of spans (``id``, ``spans``).

    The spans are written first. If they are small they are sent to all tasks, so
    the texts stay where they are; otherwise both sides are shuffled.
    """
    spans = written(spans, "spans")
    size = spans.agg(F.sum(F.size("spans") * 16 + 32)).first()[0] or 0
    return texts.join(F.broadcast(spans) if size <= BROADCAST_BYTES else spans, "id", how)


def publish_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Put a model file in the shared folder and let every executor fetch its own copy.

    Returns the name to pass to ``published_path`` inside a task. Executors
    started later fetch it too.
    """
    unique = f"{name}-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{workspace.fresh_dir(spark, 'models')}/{unique}")
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    for start in range(0, len(content), 1 << 20):
        stream.write(bytearray(content[start : start + (1 << 20)]))
    stream.close()
    spark.sparkContext.addFile(path.toString())
    return unique


def publish_parts(df: DataFrame, name: str) -> list[str]:
    """Let tasks write ``df`` to the shared folder, and every executor fetch its own copy of the Parquet files.

    Returns their names in the order of partitions, each to pass to ``published_path``.
    """
    files = written(df, name).inputFiles()
    for file in files:
        df.sparkSession.sparkContext.addFile(file)
    return sorted(file.rsplit("/", 1)[1] for file in files)


def published_path(name: str) -> str:
    return SparkFiles.get(name)


def pack_arrays(arrays: dict[str, np.ndarray]) -> bytes:
    """Arrays as one flat file that ``map_arrays`` can memory-map: a header line, then the data."""
    header, offset, parts = [], 0, []
    for name, array in arrays.items():
        array = np.ascontiguousarray(array)
        header.append(f"{name}:{array.dtype.str}:{len(array)}:{offset}")
        padded = array.tobytes() + bytes(-array.nbytes % 8)
        parts.append(padded)
        offset += len(padded)
    first = ";".join(header).encode()
    first += b" " * (-(len(first) + 1) % 8) + b"\n"
    return first + b"".join(parts)


def map_arrays(path: str) -> dict[str, np.ndarray]:
    return unpack_arrays(np.memmap(path, dtype=np.uint8, mode="r").view(np.ndarray))


def unpack_arrays(data: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays of ``pack_arrays``, as views of its bytes."""
    head = bytes(data[: 1 << 16]).split(b"\n", 1)[0]
    out = {}
    for entry in head.decode().strip().split(";"):
        name, dtype, length, offset = entry.split(":")
        start = len(head) + 1 + int(offset)
        out[name] = data[start : start + int(length) * np.dtype(dtype).itemsize].view(dtype)
    return out
