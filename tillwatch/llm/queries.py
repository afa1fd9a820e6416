"""Queries that run each operator on a corpus folder and return results easy to compare and store.

The folder contains ``documents.parquet`` (doc_id, text, lang) and, for queries that need them,
``labels.parquet`` (doc_id, quality) and ``benchmark.parquet`` (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
)

from tillwatch.llm import bpe
from tillwatch.llm.decontamination import find_overlaps
from tillwatch.llm.discriminant import score_quality
from tillwatch.llm.isolation_forest import apply_quality_rules
from tillwatch.llm.language import identify_language, fit_language_profiles
from tillwatch.llm.near_duplicates import cluster_near_duplicates
from tillwatch.llm.repeats import remove_repeats
from tillwatch.llm.token_shards import read_token_shards, write_token_shards
from tillwatch.storage.scratch import make_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PASSAGE_WORDS = 51


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_texts(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a table of texts, repartitioning it if it has fewer partitions than cores."""
    df = read_table(spark, folder, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def grammar_token_shards(
    spark: SparkSession,
    folder: str,
    tokenizer: str = BYTE_TOKENIZER,
    output_dir: str | None = None,
) -> DataFrame:
    """Write compressed token shards and read back each document's offset, length and checksum.

    Without ``output_dir``, shards go to a scratch folder that is deleted when the application ends.
    """
    shard_dir = output_dir or make_scratch_folder(spark)
    write_token_shards(read_table(spark, folder, "documents"), shard_dir, tokenizer)
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_shards(spark, shard_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def isolation_forest_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base statistics and its quality rule and isolation forest results."""
    documents = read_texts(spark, folder)
    labels = read_table(spark, folder, "labels")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored = apply_quality_rules(documents, labels)
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "anomaly_score")


def spaced_seed_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and longest overlap."""
    documents = read_texts(spark, folder)
    benchmark = read_table(spark, folder, "benchmark")
    return find_overlaps(documents.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "contaminated",
        size(array_distinct("overlaps.item_id")).cast("long").alias("n_items"),
        coalesce(array_max("overlaps.n_words"), lit(0)).alias("longest_overlap_words"),
    )


def hyperdimensional_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_texts(spark, folder).withColumn("held_out", _in_fold(2, of=4))
    profiles = fit_language_profiles(documents.filter(~col("held_out")))
    return identify_language(documents, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def probminhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the lowest id in its near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated spans of 400 bytes or more, returning removal counts and the remaining text.

    The digest covers the remaining bytes. ``text`` is the same content without any partial
    characters left at span boundaries, so it can be passed directly to another operator.

    A repeated passage of over fifty words is not removed if it is under the byte threshold.
    ``n_passage_words`` counts the words in all repeated passages of over fifty words, removed or
    not, and ``passages`` gives their positions in the input.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(documents, passage_words=PASSAGE_WORDS).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        col("kept_text").alias("text"),
        "n_passage_words",
        "passages",
    )


def streaming_bpe(
    spark: SparkSession, folder: str, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    joined_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.round_trip(read_texts(spark, folder), tokenizer).select(
        "doc_id",
        "n_tokens",
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quadratic_discriminant_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    documents = read_texts(spark, folder)
    labels = read_table(spark, folder, "labels")
    held_out = _in_fold(0, of=5)
    scored = score_quality(documents, labels.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
