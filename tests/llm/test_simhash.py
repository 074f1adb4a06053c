import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import col

from airledger.llm import simhash
from airledger.runtime import create_small_df
from tests.helpers import find_connected_components, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    generate_prose,
    table,
    with_conflicting_columns,
    split_words,
)


def reference_simhash(text):
    tokens = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def generate_clustered_fingerprints():
    """Generate random walks from boundary and random values, plus a cluster with equal popcounts per 2-bit segment."""
    rng, values = random.Random(1), set()
    for value in [0, 2**63, 2**64 - 1, *[rng.getrandbits(64) for _ in range(10)]]:
        for _ in range(12):
            values.add(value)
            bits_to_flip = rng.sample(
                [0, 1, 2, 3, 30, 31, 32, 62, 63], rng.randint(1, 3)
            )
            value ^= sum(1 << bit for bit in bits_to_flip)
    values |= {
        sum((1 + (n >> segment & 1)) << 2 * segment for segment in range(32))
        for n in range(64)
    }
    return sorted((value + 2**63) % 2**64 - 2**63 for value in values)


@pytest.mark.parametrize("segment_bits", [1, 2, 4])
def test_embedding_distance_is_lower_bound_on_hamming_distance(spark, segment_bits):
    def count_segment_bits(value):
        return [
            ((value >> shift) % 2**segment_bits).bit_count()
            for shift in range(0, 64, segment_bits)
        ]

    pairs_df = create_small_df(
        spark,
        combinations(generate_clustered_fingerprints()[::9], 2),
        "a BIGINT, b BIGINT",
    )
    embeddings = [
        simhash.embed_fingerprint(col(name), segment_bits).alias(f"{name}_point")
        for name in "ab"
    ]
    distance_col = simhash.manhattan_distance(
        col("a_point"), col("b_point"), segment_bits
    )
    for a, b, distance in collect_sorted_rows(
        pairs_df.select("*", *embeddings).select("a", "b", distance_col)
    ):
        assert distance == sum(
            abs(x - y)
            for x, y in zip(count_segment_bits(a), count_segment_bits(b), strict=True)
        )
        assert distance <= hamming_distance(a, b)


@pytest.mark.parametrize(
    ("max_distance", "cell_capacity"), [(1, 32), (2, 32), (2, 2), (3, 999)]
)
def test_grid_join_matches_brute_force(spark, max_distance, cell_capacity):
    values = generate_clustered_fingerprints()
    actual_df = simhash.find_hamming_pairs(
        create_small_df(spark, zip(values), "bits BIGINT"), max_distance, cell_capacity
    )
    expected = [
        pair
        for pair in combinations(values, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert collect_sorted_rows(actual_df) == expected


def test_near_duplicate_groups_match_brute_force(spark, many_partitions):
    tokens = split_words(generate_prose(1, 1500))
    suffixes = [" ".join(tokens[2 * n :]) for n in range(40)]
    texts = [
        *suffixes[::-1],
        *EDGE_CASE_TEXTS,
        "ONE",
        "école",
        "ÉCOLE",
        *[generate_prose(2, 90)] * 30,
        generate_prose(3, 40_000),
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    groups = find_connected_components(range(len(texts)), edges)
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[min(group)]) > 2
        for doc_id, group in groups.items()
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for doc_id, group in groups.items()
    ]
    assert (
        collect_sorted_rows(
            simhash.find_near_duplicate_groups(make_documents(spark, texts))
        )
        == expected
    )


def test_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_prose(n, 100) for n in range(3))
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (9, text_a.upper()),
        (None, text_b),
        (5, text_c),
        (3, None),
        (4, " "),
    ]
    deduped_rows = simhash.drop_near_duplicates(
        with_conflicting_columns(table(spark, rows))
    ).collect()
    assert len(deduped_rows) == 4
    assert {(row.doc_id, row.text) for row in deduped_rows} == {
        (5, text_a),
        (None, text_b),
        (5, text_c),
        (3, None),
    }
    assert_columns_preserved(deduped_rows)


def test_deduplicates_heavily_skewed_input(spark):
    unique_rows = [(n, generate_prose(n, 60)) for n in range(1, 20)]
    rows = [
        *[(None, generate_prose(0, 60)), (None, generate_prose(1, 60))] * 400,
        *unique_rows,
    ]
    deduped_df = simhash.drop_near_duplicates(
        with_conflicting_columns(table(spark, rows))
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [rows[0], *unique_rows]


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted_rows(simhash.find_near_duplicate_groups(table(spark, []))) == []
    )
