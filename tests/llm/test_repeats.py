"""Test suffix sorting against a string sort and repeat detection against brute-force counts."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import compress, pairwise

import numpy as np
import pytest

from tallyhouse.llm import repeats
from tallyhouse.llm.documents import WHITESPACE
from tallyhouse.llm.repeats import drop_repeats, find_repeats, repeated_passages
from tallyhouse.llm.suffix_sort import hash_bases, sort_suffixes
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    collect_ids_and_texts,
    generate_text,
    sample_rows,
)


def reference_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [hash(t[n : n + length]) for n in range(len(t) - length + 1)] for t in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        keep_mask = bytearray([1] * len(text))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                keep_mask[start : start + length] = bytes(length)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        yield doc_id, len(text), spans, bytes(compress(text, keep_mask))


def assert_finds_all_repeats(spark, rows, length, part_size):
    actual = find_repeats(documents(spark, rows), length, part_size).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in actual
    ]
    assert_rows(actual, reference_repeats(rows, length))


def reference_passages(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [hash(tuple(words[n : n + length])) for n in range(len(words) - length + 1)]
        for words in map(bytes.split, texts)
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        words, keep_mask = list(re.finditer(rb"\S+", text)), bytearray([1] * len(text))
        for first, last, window in zip(words, words[length - 1 :], doc_windows):
            if counts[window] > 1:
                keep_mask[first.start() : last.end()] = bytes(
                    last.end() - first.start()
                )
        yield doc_id, [match.span() for match in re.finditer(b"\0+", keep_mask)]


def assert_finds_all_passages(spark, rows, length, part_size):
    actual = find_repeats(
        documents(spark, rows), part_size=part_size, min_words=length
    ).collect()
    actual = [(row.doc_id, list(map(tuple, row.passages))) for row in actual]
    assert_rows(actual, reference_passages(rows, length))


@pytest.mark.parametrize("weak_bases", [[], [1, 0]])
def test_sorts_suffixes_within_groups_despite_hash_collisions(weak_bases):
    rng = np.random.default_rng(1)
    data = rng.choice([0, 97, 255], 400, p=[0.1, 0.8, 0.1]).astype(np.uint8)
    starts = rng.integers(0, 401, 300)
    group_sizes = np.array([1, 2, 3, 37, 257])
    lengths = np.minimum(rng.integers(0, 60, 300), len(data) - starts)
    order, lcp = sort_suffixes(
        data, starts, lengths, group_sizes, [*weak_bases, next(hash_bases())]
    )
    suffixes = [
        data[start : start + length].tobytes() for start, length in zip(starts, lengths)
    ]
    for group_start, group_end in pairwise([0, *group_sizes.cumsum()]):
        sorted_suffixes = [suffixes[n] for n in order[group_start:group_end]]
        assert sorted_suffixes == sorted(suffixes[group_start:group_end])
        expected_lcp = [
            len(os.path.commonprefix(pair)) for pair in pairwise(sorted_suffixes)
        ]
        assert lcp[group_start:group_end].tolist() == [-1, *expected_lcp]


def test_detects_hash_collision():
    data = np.frombuffer(b"abba", np.uint8)
    lengths = np.array([2, 2])
    with pytest.raises(ValueError, match="collided"):
        sort_suffixes(data, np.array([0, 2]), lengths, lengths[:1], bases=[1])


def test_sample_matches_brute_force(spark, small_export):
    rows = sample_rows(spark, small_export)
    byte_stats = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in reference_repeats(rows, 400)
    ]
    expected = [
        (*row, sum(end - start for start, end in passages), len(passages))
        for row, (_, passages) in zip(byte_stats, reference_passages(rows, 51))
    ]
    assert_rows(repeated_passages(spark, small_export), expected)


def test_report_counts_but_retains_51_word_passages_under_400_bytes(spark, tmp_path):
    at_threshold, below_threshold = (
        " ".join(f"{word}{n}" for n in range(size))
        for word, size in zip("ab", (51, 50))
    )
    rows = list(
        enumerate(
            [
                f"one {at_threshold} two",
                f"{at_threshold} three",
                f"four {below_threshold}",
                f"{below_threshold} five",
                None,
            ]
        )
    )
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (
            doc_id,
            size,
            0,
            0,
            hashlib.sha256(retained).hexdigest(),
            count * len(at_threshold),
            count,
        )
        for (doc_id, size, _, retained), count in zip(
            reference_repeats(rows, 400), [1, 1, 0, 0, 0]
        )
    ]
    assert_rows(repeated_passages(spark, str(tmp_path)), expected)


def test_finds_word_repeats_at_boundaries_and_in_periodic_and_long_texts(spark):
    words = generate_text(200, 1).split()
    long_text = generate_text(90_000, 2)
    long_text_words = long_text.split()
    chunk_size = repeats.WORD_WINDOWS_PER_CHUNK
    texts = [
        *[
            " ".join(words[:51]),
            WHITESPACE.join(["", *words[:51], ""]),
            "\xa0".join(words[:51]),
        ],
        *[" ".join(words[60:111]), " ".join(words[60:111]) + "s"],
        *[" ".join(words[120:160]), " ".join(words[160:]), " ".join(words[120:])],
        *["x " * 51, "y " * 52, "z " * 20_000, "tick tock " * 300, " " * 300_000],
        *[
            f"\n{long_text}",
            *[
                " ".join(long_text_words[n : n + 51])
                for n in (chunk_size - 1, 2 * chunk_size, 89_949)
            ],
        ],
    ]
    assert_finds_all_passages(spark, [*EDGE_CASE_ROWS, *enumerate(texts)], 51, 4096)


@pytest.mark.parametrize("part_size, part_bytes", [(24, 2**23), (4096, 1000)])
def test_splitting_hot_keys_preserves_word_repeats(
    spark, cluster_plans, monkeypatch, part_size, part_bytes
):
    monkeypatch.setattr(repeats, "BYTES_PER_PART", part_bytes)
    rng = random.Random(part_size)
    passages = [" ".join(rng.choices(["a", "ab"], k=size)) for size in (5, 11, 13, 30)]
    texts = [
        " ".join(
            " ".join([rng.choice(passages), *rng.choices("abé", k=5)])
            for _ in range(n % 4)
        )
        for n in range(300)
    ]
    duplicate_rows = [(7, generate_text(20, 1))] * 50
    assert_finds_all_passages(
        spark, [*EDGE_CASE_ROWS, *enumerate(texts), *duplicate_rows], 12, part_size
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], EDGE_CASE_ROWS])
def test_short_texts_have_no_repeated_passages(spark, rows):
    assert_finds_all_passages(spark, rows, 51, 4096)


def test_finds_byte_repeats_at_boundaries_and_in_periodic_and_long_texts(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=1200))
    long_text = generate_text(90_000, 2)
    texts = [
        *[
            f"1{passage[:400]}2",
            f"3{passage[:400]}4",
            f"5{passage[400:799]}6",
            passage[400:799],
        ],
        *[passage[800:1000], passage[1000:], passage[800:]],
        *["x" * 400, "y" * 401, "z" * 20_000, "tick tock " * 300, "\0" * 900],
        *[
            long_text,
            long_text.encode()[2**18 - 3000 : 2**18 + 3000].decode(errors="ignore"),
        ],
    ]
    assert_finds_all_repeats(spark, [*EDGE_CASE_ROWS, *enumerate(texts)], 400, 4096)


@pytest.mark.parametrize("length, part_size", [(1, 500), (12, 4096), (40, 24)])
def test_splitting_hot_keys_preserves_byte_repeats(
    spark, cluster_plans, length, part_size
):
    rng = random.Random(length)
    passages = ["".join(rng.choices("ab", k=size)) for size in (15, 35, 45, 90)]
    texts = [
        "".join(
            rng.choice(passages) + "".join(rng.choices("abé", k=9))
            for _ in range(n % 4)
        )
        for n in range(300)
    ]
    duplicate_rows = [(7, generate_text(20, 1))] * 50
    assert_finds_all_repeats(
        spark, [*EDGE_CASE_ROWS, *enumerate(texts), *duplicate_rows], length, part_size
    )


def test_drop_repeats_preserves_character_boundaries_and_other_columns(spark):
    shared_passage = "0123456789"
    rows = [
        (1, f"aé{shared_passage}èb"),
        (2, f"c©{shared_passage}êd"),
        (3, shared_passage),
        (4, None),
        (5, ""),
        (6, "own"),
    ]
    deduplicated = collect_ids_and_texts(drop_repeats(documents(spark, rows), 10))
    assert_rows(deduplicated, [(1, "ab"), (2, "cd"), (4, None), (5, ""), (6, "own")])


def test_drop_repeats_applies_word_and_byte_thresholds(spark):
    rng = random.Random(1)
    at_threshold = [
        " ".join(rng.choices("abcdefgh", k=51)),
        "".join(rng.choice("éü") + rng.choice(WHITESPACE) for _ in range(51)).strip(),
        " ".join("".join(rng.choices("abcdefgh", k=size)) for size in (200, 199)),
    ]
    below_threshold = [
        " ".join(rng.choices(["one", "three", "eleven"], k=50)),
        " ".join("".join(rng.choices("abcdefgh", k=size)) for size in (200, 198)),
        " " * 399,
    ]
    rows, expected = [], []
    for passage in [*at_threshold, *below_threshold]:
        for template in ("own words\n({}) stay", "[{}]\tso do these"):
            expected.append(
                (
                    len(rows),
                    template.format(passage if passage in below_threshold else ""),
                )
            )
            rows.append((len(rows), template.format(passage)))
    deduplicated = collect_ids_and_texts(
        drop_repeats(documents(spark, [*EDGE_CASE_ROWS, *rows]))
    )
    assert_rows(deduplicated, [*EDGE_CASE_ROWS, *expected])


def test_drop_repeats_removes_all_shared_passages_from_sample(spark, small_export):
    def hash_passages(text):
        words = list(re.finditer(f"[^{WHITESPACE}]+", text or ""))
        return {
            hash(text[first.start() : last.end()])
            for first, last in zip(words, words[50:])
        }

    rows = sample_rows(spark, small_export)
    doc_frequency = Counter(
        passage for _, text in rows for passage in hash_passages(text)
    )
    deduplicated = collect_ids_and_texts(drop_repeats(documents(spark, rows)))
    assert max(doc_frequency.values()) > 1
    assert (
        max(
            doc_frequency[passage]
            for _, text in deduplicated
            for passage in hash_passages(text)
        )
        == 1
    )


def test_empty_input_has_no_repeats(spark):
    assert find_repeats(documents(spark, [])).collect() == []
