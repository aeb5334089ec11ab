"""Count the tokens in each field or section of a document, as a model would see them.

Encoding sections separately gives incorrect counts, because tokens can cross section boundaries.
Instead, the whole document is encoded once, token character spans are joined to section spans, and
a rule attributes each crossing token to one section. Section counts sum to the document's count.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    char_length,
    coalesce,
    concat,
    concat_ws,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    struct,
    substr,
    transform,
)

from tallyhouse.llm.batches import Columns, Ragged, map_texts, places, find_run_starts
from tallyhouse.llm.byte_bpe import DEFAULT_FILE, load_bpe
from tallyhouse.llm.documents import doc_id, let, read_table, text_or_empty
from tallyhouse.llm.vocabulary import is_utf8_start_byte, resolve_tokenizer_path

# A crossing token is attributed to the section containing its first character, its last, or the
# most characters. Each rule ranks the sections the token overlaps; ties go to the earlier section.
CROSSING_RULES = {
    "first": lambda section, overlap: section,
    "last": lambda section, overlap: -section,
    "majority": lambda section, overlap: -overlap,
}

SCHEMA = (
    "doc_id long, section int, name string, start long, end long, "
    "n_tokens long, n_crossing long, token_share double"
)


def _section_struct(name: str, text: Column) -> Column:
    return struct(lit(name).alias("name"), text.alias("text"))


def fields(separator: str = "\n", **columns: Column) -> Column:
    """Build one section per named field, appending ``separator`` to all but the last."""
    suffixes = [separator] * (len(columns) - 1) + [""]
    texts = [
        concat_ws("", column, lit(suffix))
        for column, suffix in zip(columns.values(), suffixes)
    ]
    return array(*map(_section_struct, columns, texts))


def split_lead_and_paragraphs(text: Column) -> Column:
    """Split prose into sections: the first sentence, then one per remaining line."""

    def build_sections(lead: Column) -> Column:
        body = substr(text, char_length(lead) + 1)
        lines = regexp_extract_all(body, lit(r"[^\n]++\n?|\n"), 0)
        paragraphs = transform(lines, lambda line: _section_struct("paragraph", line))
        return concat(array(_section_struct("lead", lead)), paragraphs)

    return let(regexp_extract(text, r"\A[^.!?\n]*+[.!?]*+\s?", 0), build_sections)


def token_spans(texts: Ragged, tokenizer_path: str) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's first and last character offsets in the concatenated texts."""
    encoder = load_bpe(tokenizer_path)
    byte_lengths = encoder.token_bytes.take(encoder.encode(texts).values)
    byte_ends = np.cumsum(byte_lengths)
    byte_to_char = np.cumsum(is_utf8_start_byte(texts.values), dtype=np.int32) - 1
    return byte_to_char[byte_ends - byte_lengths], byte_to_char[byte_ends - 1]


def _attribute_tokens_to_sections(
    batch: pa.RecordBatch, rule: str, tokenizer_path: str
) -> Columns:
    first_char, last_char = token_spans(Ragged.of_binary(batch["text"]), tokenizer_path)
    row_index, index_in_doc = places(batch["sections"].value_lengths().to_numpy())
    names, lengths = batch["sections"].flatten().flatten()
    lengths = lengths.to_numpy()
    ends = np.cumsum(lengths)
    starts = ends - lengths
    count_by_section = partial(np.bincount, minlength=len(lengths))

    char_to_section = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    first_section = char_to_section.take(first_char)
    last_section = char_to_section.take(last_char)
    contained_counts = count_by_section(first_section[first_section == last_section])

    crossing_tokens = np.flatnonzero(first_section != last_section)
    crossing_index, section_offset = places(
        (last_section - first_section)[crossing_tokens] + 1
    )
    token = crossing_tokens[crossing_index]
    section = first_section[token] + section_offset
    overlap = np.minimum(last_char[token] + 1, ends[section]) - np.maximum(
        first_char[token], starts[section]
    )
    rank_order = np.lexsort((CROSSING_RULES[rule](section, overlap), token))
    doc_starts = starts[np.arange(len(starts)) - index_in_doc]
    return {
        "doc_id": batch["doc_id"].take(row_index),
        "section": index_in_doc,
        "name": names,
        "start": starts - doc_starts,
        "end": ends - doc_starts,
        "n_tokens": contained_counts
        + count_by_section(section[rank_order[find_run_starts(token)]]),
        "n_crossing": count_by_section(section[overlap > 0]),
        "token_share": contained_counts
        + count_by_section(
            section, overlap / (last_char[token] + 1 - first_char[token])
        ),
    }


def count_tokens(
    docs: DataFrame,
    sections: Column,
    rule: str = "majority",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return one row per section, given each document as a ``sections`` array of ``(name, text)``.

    ``start`` and ``end`` are code point offsets. ``n_tokens`` attributes tokens by ``rule``,
    ``n_crossing`` counts tokens that lie only partly in the section, and ``token_share`` prorates
    those by character overlap. A null or empty section has zero counts, and a document without
    sections produces no rows. Input rows are processed independently, regardless of their ids.
    """
    if rule not in CROSSING_RULES:
        raise ValueError(f"The rule must be one of {', '.join(CROSSING_RULES)}")

    def sanitize_text(section: Column) -> Column:
        return make_valid_utf8(coalesce(section["text"], lit("")))

    def measure_section(section: Column) -> Column:
        length = char_length(sanitize_text(section))
        return struct(section["name"].alias("name"), length.alias("length"))

    full_texts = docs.select(doc_id(), sections.alias("sections")).select(
        "doc_id",
        concat_ws("", transform("sections", sanitize_text))
        .cast("binary")
        .alias("text"),
        coalesce(transform("sections", measure_section), array()).alias("sections"),
    )
    path = resolve_tokenizer_path(tokenizer_path, DEFAULT_FILE)
    return map_texts(
        full_texts,
        partial(_attribute_tokens_to_sections, rule=rule, tokenizer_path=path),
        SCHEMA,
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token counts for each document's first sentence and paragraphs."""
    return count_tokens(
        read_table(spark, data_dir), split_lead_and_paragraphs(text_or_empty())
    )
