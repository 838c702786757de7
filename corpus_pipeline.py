"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists them in order. Each takes the documents its predecessor kept and
the dataset folder; its result is written as Parquet before the next one reads it,
so a stage that fails is repeated from the last written result. All but the last
return the columns of the documents. Run it with ``run(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.llm import exact_duplicates, near_duplicates, personal_data, quality_rules, queries
from crashlens.llm.shared import read_table, written


def quality_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the limits and the learned rules keep."""
    return quality_rules.keep_good(docs, read_table(spark, data_dir, "labels"))


def exact_duplicate_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_duplicates.drop_duplicates(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return near_duplicates.keep_first(docs, words_each=4, distance=4)


def personal_data_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    return personal_data.redact(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all documents in sequences of 2,048 tokens."""
    return queries.packed_documents(spark, data_dir, documents=docs)


STAGES = [
    ("quality rules", quality_stage),
    ("exact duplicates", exact_duplicate_stage),
    ("near duplicates", near_duplicate_stage),
    ("personal data", personal_data_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a dataset folder; the result is the last stage's."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
