"""Helpers for the document schema the operators expect: an integer ``doc_id`` and a ``text``.

Both are nullable and duplicate rows are allowed. Null text is treated as empty. Other columns may
have any name, since operators either drop them or nest them in a single struct.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.membership import filter_by_bitmap, build_id_bitmap
from tallyhouse.scratch import materialize
from tallyhouse.session import configure

# The characters that separate words.
WHITESPACE = " \t\n\x0b\x0c\r"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from a corpus directory that holds one ``<name>.parquet`` per table."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary").alias("text")


def id_key() -> Column:
    """Return ``doc_id`` as a join key. Null maps to 0, so it can prefilter but is not unique."""
    return coalesce(col("doc_id").cast("long"), lit(0)).alias("id_key")


def row_hash() -> Column:
    """Return a hash that distinguishes rows with the same id but different text."""
    return xxhash64(col("doc_id").cast("long"), text_or_empty()).alias("row_hash")


def doc_id_sort_keys() -> list[Column]:
    """Return sort keys that order by ``doc_id`` with nulls last."""
    return [isnull("doc_id").alias("lacks_id"), doc_id()]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row despite optimizer rewrites."""
    return transform(array(value), lambda x: body(x))[0]


def build_packed_ids(df: DataFrame) -> DataFrame:
    """Build an ``id_key`` bitmap, materialized so that Spark broadcasts it only if it is small."""
    return materialize(build_id_bitmap(df, "id_key"))


def find_ids_with_duplicate_value(df: DataFrame, value: Column) -> DataFrame:
    """Return the ``id_key`` bitmap of rows whose ``value`` occurs more than once."""
    values_df = df.select(id_key(), value.alias("value"))
    duplicates_df = values_df.groupBy("value").count().filter("count > 1")
    return build_packed_ids(lookup_join(values_df, duplicates_df, "value", "left_semi"))


def _filter_by_ids(df: DataFrame, id_bitmap: DataFrame, how: str) -> DataFrame:
    keyed_df = df.select(id_key(), struct("*").alias("row"))
    return filter_by_bitmap(keyed_df, id_bitmap, "id_key", how).select("row.*")


def semi_join_ids(df: DataFrame, id_bitmap: DataFrame) -> DataFrame:
    """Return rows whose ``id_key`` is in ``id_bitmap``.

    Texts are shuffled only if the bitmap is too large to broadcast.
    """
    return _filter_by_ids(df, id_bitmap, "left_semi")


def anti_join_ids(df: DataFrame, id_bitmap: DataFrame) -> DataFrame:
    """Return the rows that :func:`semi_join_ids` filters out."""
    return _filter_by_ids(df, id_bitmap, "left_anti")
