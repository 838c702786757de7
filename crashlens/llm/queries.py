"""The corpus operators applied to the tables of a dataset folder, with production settings.

Every function takes a session and a folder that holds ``documents.parquet`` (and
``labels.parquet`` or ``pages.parquet`` where named). Vocabulary files are read from
the folder in the environment variable ``TOKENIZER_DIR`` unless another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import benchmark_overlap, collocations, exact_duplicates, language_id, lexicon, near_duplicates
from crashlens.llm import packing, personal_data, quality_rules, repeated_passages, token_counts, url_filter
from crashlens.llm.shared import read_table
from crashlens.llm.url_filter import Rule

TOKEN_LIMIT = 4096
SEQUENCE_TOKENS = 2048
SITE_RULES = [
    Rule.parse("allow", "org/"),
    Rule.parse("block", "example.org/es/"),
    Rule.parse("block", "example.org/en/1"),
    Rule.parse("allow", "com/fr/"),
    Rule.parse("block", "com/de/"),
]


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds e-mail addresses, IP addresses, card and phone numbers, disguised ones too."""
    return personal_data.find_personal_data(read_table(spark, data_dir, "documents"))


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the 200-byte passages that occur elsewhere."""
    left = repeated_passages.remove_repeated(read_table(spark, data_dir, "documents"), length=200, keep_first=False)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it passes a context of 4,096."""
    model = _vocabulary("piece_bpe_32k.model", tokenizer_dir)
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"), model)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether fixed limits and learned rules keep it."""
    documents, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return quality_rules.judge(documents, labels)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from models that never saw a quarter of them."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    found = language_id.identify(read_table(spark, data_dir, "documents"), training=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_encoding(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    vocabulary = _vocabulary("byte_bpe_50k.json", tokenizer_dir)
    return lexicon.encoding_digests(read_table(spark, data_dir, "documents"), vocabulary)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: SimHash of four-word shingles, at most 4 bits apart."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), words_each=4, distance=4)


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, documents: DataFrame | None = None
) -> DataFrame:
    """All documents as token sequences of 2,048, each document closed by id 0."""
    documents = documents if documents is not None else read_table(spark, data_dir, "documents")
    vocabulary = _vocabulary("word_bpe_49k.json", tokenizer_dir)
    pieces = packing.tokenised_pieces(documents, vocabulary, SEQUENCE_TOKENS, end_id=0)
    packed = packing.pack(packing.with_checksums(pieces), SEQUENCE_TOKENS)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), SITE_RULES)


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document and the one that stays."""
    return exact_duplicates.find_duplicates(read_table(spark, data_dir, "documents"))


def document_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items: runs of ten words, or whole shorter items."""
    documents, items = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return benchmark_overlap.find_overlaps(documents, items)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together most beyond chance, at least 100 times."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
