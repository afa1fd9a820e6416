"""Five-stage pipeline from raw documents to token IDs. Each stage reads the previous one's output.

A stage takes a SparkSession, the documents and the corpus directory. All but the last preserve the
input columns, whatever their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, struct, when

from tillwatch.llm import bpe
from tillwatch.llm.decontamination import find_overlaps
from tillwatch.llm.language import (
    UNDETERMINED,
    identify_language,
    fit_language_profiles,
)
from tillwatch.llm.near_duplicates import drop_near_duplicates
from tillwatch.llm.queries import WORD_TOKENIZER, read_table, read_texts
from tillwatch.llm.repeats import remove_repeats
from tillwatch.llm.tasks import checkpoint_to_storage

# About six times the chance cosine similarity between text in an unknown script and a language.
MIN_LANGUAGE_SCORE = 0.1
# About fifty short words: longer than a menu line or a licence notice, shorter than a paragraph.
MIN_REPEAT_BYTES = 250


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages in the corpus's ``lang`` column.

    Null texts and texts without letters are dropped. A null ``lang`` alone does not drop a row, but
    if every ``lang`` is null, no language is recognized. Duplicate rows get the same result.
    """
    scored_df = identify_language(_pack_documents(docs), fit_language_profiles(docs))
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return scored_df.filter(is_known).select("document.*")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ``doc_id``, per cluster of exact and near duplicates.

    Rows with no words or a null ID are not compared and are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a repeated passage and recompute ``n_chars``.

    Documents reduced to whitespace are dropped. Null texts and texts without repeats are unchanged.
    """
    has_repeats = col("n_removed") > 0
    deduped_df = remove_repeats(_pack_documents(docs), MIN_REPEAT_BYTES)
    document = col("document").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", length("kept_text"))
    # Explode to drop the emptied rows; a filter would make Spark process every text twice.
    output = when(~has_repeats, array("document"))
    return deduped_df.select(
        inline(output.when(col("kept_text").rlike(r"\S"), array(document)))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item in ``sf_dir``. Null texts are kept."""
    flagged_df = find_overlaps(
        _pack_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``decoded``. Null text has no tokens."""
    return bpe.round_trip(docs.select("doc_id", "text"), WORD_TOKENIZER).drop("text")


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, checkpointing each stage to Parquet."""
    docs = read_texts(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select the ID and text, plus the full row as a struct to avoid column name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("document"))
