"""Reconstruct chat threads from email or forum messages using only their quoted text.

Each message is parsed into unquoted text and quotes by nesting level. Passages from both are
normalised and hashed, and each quoted passage is joined to the latest earlier message containing it
unquoted. This as-of join yields one source per quote, however many messages share the passage. It
runs over sorted ranges, so a common passage does not skew a single task.

A message's parent is the source of its longest matched passage at the outermost level with a match.
A passage combined with its nested quote counts as longer, which disambiguates identical messages.
If the quoted message is missing, matching falls back to its ancestor at the next quote level.
"""

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    format_string,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    unix_micros,
    when,
)
from xxhash import xxh3_128_digest

from tallyhouse.llm.batches import Columns, map_texts
from tallyhouse.llm.documents import text_bytes
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.membership import semi_join, build_key_filter
from tallyhouse.operators.ordered import previous_non_null, running_sum, scan_groups
from tallyhouse.scratch import materialize

MIN_SENTENCE_CHARS = 30
TURNS_PER_CHAT = 64

# ChatML template for one turn, formatted with its role and text.
TURN_FORMAT = "<|im_start|>%s\n%s<|im_end|>\n"
DEFAULT_ROLE = "user"

_QUOTE_PREFIX = re.compile(r"(?:[ \t]*+>)*+")
_ATTRIBUTION = re.compile(r"\b(?:wrote|writes|schrieb|a écrit|escribió) ?:\s*+\Z")
_SENTENCE_END = re.compile(r"(?<=[.!?]) ")

_MESSAGE_ORDER = ["sent_at", "message_id", "row"]


def group_lines_by_quote_level(text: str) -> dict[int, list[str]]:
    """Group lines by ``>`` nesting level, removing quote prefixes and attribution lines."""
    levels, previous = defaultdict(list), None
    for line in text.replace("\r\n", "\n").split("\n"):
        prefix = _QUOTE_PREFIX.match(line)[0]
        level = prefix.count(">")
        content = line[len(prefix) :]
        if content.strip():
            if (
                previous
                and previous[0] < level
                and _ATTRIBUTION.search(levels[previous[0]][previous[1]])
            ):
                del levels[previous[0]][previous[1]]
            previous = level, len(levels[level])
        levels[level].append(content)
    return levels


def _extract_passages(levels: dict[int, list[str]]) -> Iterator[tuple[int, str, bool]]:
    """Yield ``(level, text, is_sentence)`` per passage, starting each level with its longest.

    Case and line breaks are ignored because email clients rewrap quoted text.
    """
    texts = {
        level: " ".join(" ".join(lines).casefold().split())
        for level, lines in levels.items()
    }
    for level, text in sorted(texts.items()):
        if text:
            sentences = [
                s for s in _SENTENCE_END.split(text) if len(s) >= MIN_SENTENCE_CHARS
            ]
            if texts.get(level + 1):
                yield level, f"{text}\n{texts[level + 1]}", False
            if sentences != [text]:
                yield level, text, False
            for sentence in sentences:
                yield level, sentence, True


def _parse(batch: pa.RecordBatch) -> Columns:
    columns = {"text": [], "own": [], "quoted": []}
    for text in batch["text"].to_pylist():
        levels = group_lines_by_quote_level(text.decode(errors="replace"))
        unquoted = {}
        quoted = {}
        for level, passage, is_sentence in _extract_passages(levels):
            digest = xxh3_128_digest(passage.encode())
            passages_by_digest = quoted if level else unquoted
            passages_by_digest.setdefault(
                digest, (digest, level, len(passage), is_sentence)
            )
        columns["text"].append("\n".join(levels[0]).strip())
        columns["own"].append(list(unquoted.values()))
        columns["quoted"].append(list(quoted.values()))
    return {name: batch[name] for name in ("message_id", "sent_at", "role")} | columns


def _parse_messages(messages: DataFrame) -> DataFrame:
    typed = messages.select(
        col("message_id").cast("long"),
        unix_micros(col("sent_at").cast("timestamp")).alias("sent_at"),
        col("role").cast("string"),
        text_bytes(),
    )
    passages_type = (
        "array<struct<digest: binary, level: int, size: long, is_sentence: boolean>>"
    )
    schema = "message_id long, sent_at long, role string, text string"
    parsed = map_texts(
        typed, _parse, f"{schema}, own {passages_type}, quoted {passages_type}"
    )
    return materialize(parsed.withColumn("row", monotonically_increasing_id()))


def _explode_passages(parsed: DataFrame, passages: Column | str) -> DataFrame:
    return parsed.select(*_MESSAGE_ORDER, inline(passages))


def _match_quotes_to_parents(passages: DataFrame) -> DataFrame:
    """Return the best-matching ``parent`` for each ``row`` that quotes an earlier message."""
    passages = passages.drop("is_sentence").withColumn("is_own", col("level") == 0)
    latest_source = previous_non_null(when(col("is_own"), struct(*_MESSAGE_ORDER)))
    with_source = scan_groups(
        passages, ["digest"], [*_MESSAGE_ORDER, "is_own"], source=latest_source
    )
    matches = with_source.filter("NOT is_own AND source IS NOT NULL")
    best_source = F.max(struct(-col("level"), "size", "source"))["source"]
    return matches.groupBy("row").agg(best_source.alias("parent"))


def _find_reply_parents(parsed: DataFrame) -> DataFrame:
    """Return each reply's ``row`` and ``parent``. Parents are earlier, so replies form a forest.

    Most replies quote a whole message, which is the best possible match. Matching these first means
    the far more numerous sentences are sorted only if a still-unmatched message quotes them.
    """
    unquoted = _explode_passages(parsed, "own")
    full_quotes = _explode_passages(parsed, F.slice("quoted", 1, 1))
    full_matches = materialize(
        _match_quotes_to_parents(unquoted.union(full_quotes).filter("NOT is_sentence"))
    )
    unmatched_quotes = _explode_passages(
        build_key_filter(full_matches, "row", settle=True)(parsed, "left_anti"),
        "quoted",
    )
    candidates = build_key_filter(unmatched_quotes, "digest", settle=True)(
        unquoted, "left_semi"
    )
    return full_matches.union(
        _match_quotes_to_parents(candidates.unionByName(unmatched_quotes))
    )


def _find_thread_roots(replies: DataFrame) -> DataFrame:
    """Return each reply's ``row``, ``parent_id``, ``depth`` and ``root`` (row and message id).

    Uses pointer jumping, doubling the stride on each iteration. A reply whose depth is less than
    the stride has reached its root and leaves the active set.
    """
    root_expr = "struct(parent.row AS row, parent.message_id AS message_id) AS root"
    frontier = replies.selectExpr(
        "row", "parent.message_id AS parent_id", root_expr, "1L AS depth"
    )
    frontier = materialize(frontier)
    resolved, stride = frontier.limit(0), 1
    while not (active := frontier.filter(col("depth") == stride)).isEmpty():
        active = active.withColumn("via", col("root.row"))
        ancestors = resolved.union(frontier).selectExpr(
            "row AS via", "root AS further", "depth AS steps"
        )
        next_frontier = lookup_join(
            active, semi_join(ancestors, active, "via"), "via"
        ).selectExpr(
            "row",
            "parent_id",
            "coalesce(further, root) AS root",
            "depth + nvl(steps, 0) AS depth",
        )
        resolved = resolved.union(frontier.filter(col("depth") < stride))
        frontier = materialize(next_frontier)
        stride = 2 * stride
    return resolved.union(frontier)


def link_messages(messages: DataFrame) -> DataFrame:
    """Link messages into conversations, returning one turn per input row.

    The input has ``message_id``, ``sent_at``, ``role`` and ``text``. Each turn has
    ``conversation_id`` (the root message's id), ``position`` (ordered by depth, then time),
    ``message_id``, ``parent_id``, ``depth``, ``role`` and ``text`` with quotes removed.

    A message with no matching quotes, or with null or empty text, starts a conversation. Null
    timestamps sort first, and ids break ties. Duplicate rows become separate turns. Root messages
    with the same id, including null, share a conversation.
    """
    parsed = _parse_messages(messages)
    turns = parsed.select(_MESSAGE_ORDER).join(
        _find_thread_roots(_find_reply_parents(parsed)), "row", "left"
    )
    turns = turns.selectExpr(
        "struct(if(root IS NULL, message_id, root.message_id) AS id) AS conversation",
        *["parent_id", "coalesce(depth, 0) AS depth", *_MESSAGE_ORDER],
    )
    order_by = ["depth", *_MESSAGE_ORDER]
    ranked = scan_groups(turns, ["conversation"], order_by, rank=running_sum(lit(1)))
    return (
        parsed.select("row", "role", "text")
        .join(materialize(ranked), "row")
        .selectExpr(
            *["conversation.id AS conversation_id", "rank - 1 AS position"],
            *["message_id", "parent_id", "depth", "role", "text"],
        )
    )


def format_chats(
    turns: DataFrame,
    turns_per_chat: int = TURNS_PER_CHAT,
    turn_format: str = TURN_FORMAT,
) -> DataFrame:
    """Format conversations as ``chat`` text, with at most ``turns_per_chat`` turns per ``part``."""
    role = coalesce("role", lit(DEFAULT_ROLE))
    formatted = format_string(turn_format, role, "text").alias("written")
    sorted_turns = sort_array(
        collect_list(struct("position", "message_id", "parent_id", formatted))
    )
    parts = turns.groupBy(
        "conversation_id", expr(f"position div {turns_per_chat} AS part")
    )
    return parts.agg(sorted_turns.alias("turns")).selectExpr(
        *["conversation_id", "part", "size(turns) AS n_turns"],
        *["turns.message_id AS message_ids", "turns.parent_id AS parent_ids"],
        "array_join(turns.written, '') AS chat",
    )
