"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "an ber co dé el fo gü ha in jo ka lo mi ña or pe".split()
FUNCTION_WORDS = "the of and to in".split()

# Column names that the operators use internally, plus two that need quoting.
CLASHING_COLUMNS = [
    *"row rank id_key row_hash content value count group fingerprint spans start size kept".split(),
    *"length id shard score metadata sections counts parts _word _bits _block".split(),
    *["a.b", "odd name"],
]

EDGE_CASE_ROWS = [
    (1001, None),
    (1002, ""),
    (1003, " \t\r\n\x0b\x0c"),
    (None, "a row without an id"),
    (None, None),
    (1004, "a repeated row"),
    (1004, "a repeated row"),
    (1004, "the same id with another text"),
    (-(2**63), "one"),
    (2**63 - 1, "Two Words"),
    (
        0,
        "nul \x00 and no-break spaces,\x1c  🙂 漢字 ǅ İ\n\n\nit's  don't <|endoftext|> ",
    ),
]


def generate_text(num_words: int, seed: int) -> str:
    """Generate language-like text. Texts from different seeds share no long passages."""
    rng, words = random.Random(seed), []
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(FUNCTION_WORDS) if rng.random() < 0.25 else word
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0])
    return "".join(words).strip()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame, adding columns to test name collisions."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return docs.select("*", *[lit(name).alias(name) for name in CLASHING_COLUMNS])


def sample_rows(spark: SparkSession, data_dir: str) -> list[tuple]:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return [tuple(row) for row in docs.select("doc_id", "text").collect()]


def collect_ids_and_texts(filtered_df: DataFrame) -> list[tuple]:
    """Collect a filter's (doc_id, text) rows, asserting that the other columns are unchanged."""
    rows = filtered_df.collect()
    assert filtered_df.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    assert all(list(row[2:]) == CLASHING_COLUMNS for row in rows)
    return [tuple(row[:2]) for row in rows]
