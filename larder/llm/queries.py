"""Predefined queries over a directory of text tables, each stored as ``<name>.parquet``.

The tables are ``documents``, ``benchmark`` (items that must not leak into training data) and
``labels`` (for a reviewed subset of documents). Texts are reported as digests to keep results small.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from larder.llm import bpe, quality, simhash
from larder.llm.decontamination import find_contamination
from larder.llm.language_model import fit_and_score
from larder.llm.line_dedup import drop_repeated_lines
from larder.llm.substring_dedup import remove_repeated_passages
from larder.llm.suffix_dedup import remove_repeated_bytes
from larder.sources.parquet import read_balanced


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, balanced across tasks even if they are stored as a single row group."""
    return read_balanced(spark, f"{data_dir}/documents.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents labelled as good quality and not flagged as toxic."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing every repeated 400-byte substring."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _total_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, verbatim or with different parameters."""
    return find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 6/7 of the corpus."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 7 == 2
    _, scores = fit_and_score(_read_texts(spark, data_dir), held_out)
    return scores


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after passage deduplication.

    Repeated 50-word passages are kept only in the first document that contains them.
    """
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _total_length("spans").alias("n_removed"),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after line deduplication.

    Long lines found in three or more documents are kept only in the one with the largest id.
    """
    deduped = drop_repeated_lines(_read_texts(spark, data_dir))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_with_digests(_read_texts(spark, data_dir)).drop("token_ids")


def encode_with_digests(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode each row as ``token_ids``, with digests for verifying the ids and decoded text."""
    vocabulary = bpe.load_vocabulary(tokenizer_file)
    ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return bpe.encode_and_decode(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        "token_ids",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, similarity to the trusted sample and keep flag."""
    docs = _read_texts(spark, data_dir)
    counts = quality.count_ngrams(docs, read_trusted_ids(spark, data_dir))
    return quality.score_quality(docs, counts, keep_text=False)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _total_length(spans: str) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
