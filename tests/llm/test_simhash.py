"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
import re
import string
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm import simhash
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    collect_ids_and_texts,
    generate_text,
    sample_rows,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_groups(fingerprints, radius):
    groups = {value: {value} for value in fingerprints}
    for a in groups:
        for b in groups:
            if ((a ^ b) % 2**64).bit_count() <= radius and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                groups.update(dict.fromkeys(groups[a], groups[a]))
    return groups


def reference_components(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups([value for _, value in fingerprints], 3)
    for doc_id, value in fingerprints:
        member_ids = [
            n for n, other in fingerprints if other in groups[value] and n is not None
        ]
        yield doc_id, f"{value:016x}", min(member_ids, default=None)


def test_sample_matches_brute_force(spark, small_export):
    expected = reference_components(sample_rows(spark, small_export))
    assert_rows(simhash.simhash_groups(spark, small_export), expected)


def test_edge_cases_match_brute_force(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(70_000, 1)),
        (2, "spam " * 70_000),
        (3, "two WORDS"),
    ]
    rows += [(10 + n, generate_text(1000 + n, 2)) for n in range(12)]
    expected = list(reference_components(rows))
    assert len({row[2] for row in expected[-12:]}) < len(
        {row[1] for row in expected[-12:]}
    )
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(simhash.simhash_groups(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "radius, shelf_size", [(3, 10_000), (3, 20), (6, 1), (9, 1), (0, 20)]
)
def test_tiling_and_bucketing_preserve_connected_components(
    spark, cluster_plans, radius, shelf_size
):
    rng, fingerprints = random.Random(1), [0, 1, 2**64 - 1, 2**63 - 1]
    for _ in range(800):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(8)))
        neighbor = rng.choice(fingerprints[-20:]) ^ flip_mask
        fingerprints.append(neighbor if rng.random() < 0.9 else rng.getrandbits(64))
    fingerprints = [value - (value >> 63 << 64) for value in fingerprints]
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    grouped_df = simhash.group_fingerprints(
        df, radius, tile_size=8, shelf_size=shelf_size
    )
    expected_groups = reference_groups(fingerprints, radius)
    assert_rows(
        grouped_df, [(value, min(expected_groups[value])) for value in fingerprints]
    )


@pytest.mark.parametrize(
    "count, copies", [(10**4, 1), (10**9, 4), (10**11, 10), (10**13, 20)]
)
def test_buckets_stay_small_and_colocate_near_duplicates_at_any_scale(count, copies):
    block_combinations, block_bits = simhash.plan_buckets(count)
    masks = [
        sum((2**block_bits - 1) << start for start in starts)
        for starts in block_combinations
    ]
    assert len(masks) == copies and max(masks) < 2**64
    assert all(count / 2 ** mask.bit_count() <= simhash.BUCKET_SIZE for mask in masks)
    for flipped_bits in combinations(range(64), simhash.MAX_HAMMING_DISTANCE):
        flip_mask = sum(1 << bit for bit in flipped_bits)
        assert any(not mask & flip_mask for mask in masks)


def test_dedup_keeps_one_row_per_group(spark):
    text = generate_text(3000, 1)
    other_text = generate_text(3000, 2)
    rows = [
        (7, text),
        (4, text + " end"),
        (4, text + " end"),
        (None, text),
        (7, other_text),
        (9, None),
    ]
    deduplicated = collect_ids_and_texts(
        simhash.drop_near_duplicates(documents(spark, rows))
    )
    assert_rows(deduplicated, [(4, text + " end"), (7, other_text), (9, None)])


def test_empty_input_has_no_groups(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).collect() == []
