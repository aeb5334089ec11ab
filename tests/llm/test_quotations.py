"""Test thread reconstruction from quoted text. All messages are synthetic."""

import random
import textwrap

from pyspark.sql.functions import lit

from tallyhouse.llm.quotations import (
    format_chats,
    link_messages,
    group_lines_by_quote_level,
)
from tests.compare import assert_rows
from tests.llm.corpora import CLASHING_COLUMNS, generate_text


def quote_reply(text):
    return "Kim wrote:\n" + textwrap.indent(text, "> ", lambda line: True)


def make_messages_df(spark, rows):
    schema = "message_id long, sent_at long, role string, text string"
    messages = spark.createDataFrame(rows, schema)
    return messages.select("*", *[lit(0).alias(name) for name in CLASHING_COLUMNS])


def test_parses_quote_levels_and_drops_attribution_lines():
    text = "Yes.\r\nOn Monday, Kim wrote:\n\n> Really?\n> Lee wrote:\n"
    text += " > > It rains.\n>>> Hi\nAs I wrote:"
    expected = {
        0: ["Yes.", "", "As I wrote:"],
        1: [" Really?"],
        2: [" It rains."],
        3: [" Hi"],
    }
    assert group_lines_by_quote_level(text) == expected


def test_links_replies_to_parents(spark):
    long_text = "The first sentence is long enough to count. The second one is long enough as well."
    texts = [
        "Tea or coffee?",
        "Cats or dogs?",
        "Yes.\n" + quote_reply("Tea or coffee?"),
        "Yes.\n" + quote_reply("Cats or dogs?"),
        "The nested quote decides.\n"
        + quote_reply("YES.\n" + quote_reply("Tea or\ncoffee?")),
        "Otherwise the later one.\n" + quote_reply("Yes."),
        "My parent is lost.\n"
        + quote_reply("Never stored.\n" + quote_reply("Cats or dogs?")),
        quote_reply(long_text) + "\nThat was not written yet.",
        long_text,
        quote_reply("The second one is long enough as well.") + "\nA partial quote.",
    ]
    turns = link_messages(
        make_messages_df(
            spark, [(n, 60 * n, "user", text) for n, text in enumerate(texts)]
        )
    )
    expected = [
        (0, 0, 0, None, 0, "Tea or coffee?"),
        (0, 1, 2, 0, 1, "Yes."),
        (0, 2, 4, 2, 2, "The nested quote decides."),
        (1, 0, 1, None, 0, "Cats or dogs?"),
        (1, 1, 3, 1, 1, "Yes."),
        (1, 2, 6, 1, 1, "My parent is lost."),
        (1, 3, 5, 3, 2, "Otherwise the later one."),
        (7, 0, 7, None, 0, "That was not written yet."),
        (8, 0, 8, None, 0, long_text),
        (8, 1, 9, 8, 1, "A partial quote."),
    ]
    assert_rows(turns.drop("role"), expected)


def test_quoted_sentence_links_to_latest_full_or_partial_match(spark):
    sentence = "This one sentence is long enough to count."
    reply = "Agreed.\n" + quote_reply(sentence)
    texts = [sentence, reply, f"Hello. {sentence} Bye.", reply, sentence, reply]
    turns = link_messages(
        make_messages_df(spark, [(n, n, "user", text) for n, text in enumerate(texts)])
    )
    assert_rows(
        turns.select("message_id", "parent_id"), enumerate([None, 0, None, 2, None, 4])
    )


def test_reconstructs_random_threads_with_high_fan_out_and_long_chain(
    spark, cluster_plans
):
    rng = random.Random(1)
    rows = [(0, 0, "user", generate_text(30, 0))]
    expected = [(0, 0, None, 0)]
    for n in range(1, 300):
        parent = n - 1 if n < 30 else rng.choice([0, rng.randrange(n), None])
        quoted_text = (
            ""
            if parent is None
            else quote_reply(textwrap.fill(generate_text(30, parent), 40))
        )
        rows.append((n, n // 5, "user", f"{generate_text(30, n)}\n{quoted_text}"))
        root, *_, depth = (n, -1) if parent is None else expected[parent]
        expected.append((root, n, parent, depth + 1))
    turns = link_messages(make_messages_df(spark, rows)).collect()
    assert_rows(
        [(t.conversation_id, t.message_id, t.parent_id, t.depth) for t in turns],
        expected,
    )
    first_thread = sorted(
        (t.depth, t.message_id, t.position) for t in turns if t.conversation_id == 0
    )
    assert [position for *_, position in first_thread] == list(range(len(first_thread)))


def test_edge_cases_are_formatted_as_multipart_chats(spark):
    long_text = generate_text(50_000, 1)
    rows = [
        *[
            (1, None, "user", "Hi"),
            (2, 5, None, "Hello\n> hi"),
            (2, 5, None, "Hello\n> hi"),
        ],
        *[
            (None, None, None, None),
            (3, 1, "user", ">" * 5000),
            (4, 1, "user", long_text),
        ],
    ]
    chats = format_chats(
        link_messages(make_messages_df(spark, rows)),
        turns_per_chat=2,
        turn_format="%s: %s|",
    )
    expected = [
        (1, 0, 2, [1, 2], [None, 1], "user: Hi|user: Hello|"),
        (1, 1, 1, [2], [1], "user: Hello|"),
        (None, 0, 1, [None], [None], "user: |"),
        (3, 0, 1, [3], [None], "user: |"),
        (4, 0, 1, [4], [None], f"user: {long_text}|"),
    ]
    assert_rows(chats, expected)


def test_empty_input_has_no_chats(spark):
    assert format_chats(link_messages(make_messages_df(spark, []))).collect() == []
