"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the ``documents`` schema. Cheap filters run first to reduce the input to the
expensive stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length

from tallyhouse.llm.documents import read_table, text_or_empty
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.packing import plan_sequences
from tallyhouse.llm.quality_rules import drop_rejected
from tallyhouse.llm.repeats import drop_repeats
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with no text."""
    return drop_rejected(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated spans of at least 400 bytes or over 50 words, and recompute ``n_chars``.

    Documents that consist entirely of repeated spans are dropped.
    """
    deduped_df = drop_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    n_chars = char_length(text_or_empty()).cast(docs.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", n_chars)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 1024 tokens."""
    return plan_sequences(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
