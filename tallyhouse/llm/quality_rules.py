"""Filter documents using threshold rules on text counts and ratios.

The rules compile to a single expression of built-in functions, so evaluation is a scan with no
shuffle. Words are delimited by ASCII whitespace and lines by line feeds; blank lines are ignored.
All counts are zero for null or empty text, and a ratio with a zero denominator never fails a rule.
Each row is evaluated independently, regardless of its id.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    arrays_overlap,
    char_length,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    lower,
    ltrim,
    regexp_count,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tallyhouse.llm.documents import WHITESPACE, doc_id, let, read_table, text_or_empty


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on the metric ``count``, or on ``count / per`` if ``per`` is set."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        """Check for a violation, using integer arithmetic to avoid rounding errors at a bound."""
        count = counts[self.count]
        total = counts[self.per] if self.per else lit(1)
        out_of_bounds = lit(False)
        for bound, sign in ((self.least, -1), (self.most, 1)):
            if bound is not None:
                numerator, denominator = Fraction(str(bound)).as_integer_ratio()
                out_of_bounds |= sign * (count * denominator - total * numerator) > 0
        return (total > 0) & out_of_bounds


BASE_RULES = (
    QualityRule("length", "n_words", least=50),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", least=3, most=10),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.4),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)

# The most common function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on are as with be by this have
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine
    le la de et les en un une du que qui est pour dans par sur pas
    el y los se del las por con no una su para es al
""".split()

SYMBOL_PATTERN = "[#*$%&|<>]"
BULLET_PATTERN = r"^\s*+[-*•]\s"
REPEAT_NGRAM_SIZE = 3


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(WHITESPACE))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Each n-gram is suffixed with its position, then sorted so that duplicates are adjacent.
    """

    def build_ngram_entry(start: Column) -> Column:
        ngram_words = [
            get(words, start + offset) for offset in range(REPEAT_NGRAM_SIZE)
        ]
        return concat_ws(" ", *ngram_words, start.cast("string"))

    def get_positions(entry: Column) -> Column:
        start = substring_index(entry, " ", -1).cast("int")
        return sequence(start, start + REPEAT_NGRAM_SIZE - 1)

    def count_covered_words(entries: Column) -> Column:
        def get_duplicate_positions(entry: Column, index: Column) -> Column:
            next_entry = get(entries, index + 1)
            ngram, next_ngram = (
                substring_index(e, " ", REPEAT_NGRAM_SIZE) for e in (entry, next_entry)
            )
            return when(
                ngram == next_ngram,
                concat(get_positions(entry), get_positions(next_entry)),
            )

        positions = flatten(array_compact(transform(entries, get_duplicate_positions)))
        return size(array_distinct(positions))

    last_start = size(words) - REPEAT_NGRAM_SIZE
    entries = sort_array(transform(sequence(lit(0), last_start), build_ngram_entry))
    return when(last_start > 0, let(entries, count_covered_words)).otherwise(0)


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of all the counts that a rule can reference."""

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": char_length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(*stop_words))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_PATTERN))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    words = array_remove(split(text, f"[{WHITESPACE}]"), "")
    lines = F.filter(split(text, "\n"), lambda line: ltrim(line, lit(WHITESPACE)) != "")
    return let(
        words, lambda words: let(lines, lambda lines: build_counts(words, lines))
    )


def broken_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    """Return the names of the violated rules, in the order of ``rules``."""
    names = [when(rule.is_broken(counts), rule.name) for rule in rules]
    return array_compact(array(*names).cast("array<string>"))


def evaluate_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``broken_rules`` and ``kept`` (all rules passed)."""
    doc_counts = docs.select(
        doc_id(), text_counts(text_or_empty(), stop_words).alias("counts")
    )
    violations = broken_rules(col("counts"), rules)
    return doc_counts.select(
        "doc_id",
        "counts.*",
        violations.alias("broken_rules"),
        (size(violations) == 0).alias("kept"),
    )


def drop_rejected(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, preserving all columns."""
    violations = let(
        text_counts(text_or_empty(), stop_words),
        lambda counts: broken_rules(counts, rules),
    )
    return docs.filter(size(violations) == 0)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and rule results for every document.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    base_rule_names = array(*[lit(rule.name) for rule in BASE_RULES])
    return evaluate_quality_rules(read_table(spark, data_dir)).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        arrays_overlap("broken_rules", base_rule_names).alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )
