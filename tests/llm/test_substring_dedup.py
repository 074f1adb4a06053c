import random
import re

import pytest

from airledger.llm.spill import MemoryBudget
from airledger.llm.substring_dedup import ShardingConfig, find_repeats, remove_repeats
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    generate_prose,
    table,
    with_conflicting_columns,
)


def reference_substring_dedup(texts, width):
    """Yield each text's index, removed spans and remaining bytes, using a set of all previously seen windows."""
    seen = set()
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - width + 1):
            if data[offset : offset + width] in seen:
                duplicate_mask[offset : offset + width] = b"x" * width
            seen.add(data[offset : offset + width])
        kept = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], kept


def test_find_repeats_matches_reference(spark, many_partitions):
    passage = generate_prose("passage", 120)
    long_text = generate_prose("long", 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{generate_prose(n, 50)} {passage} {generate_prose(-n, 50)}"
            for n in range(1, 6)
        ],
        *[f"<{passage[:size]}>" for size in (99, 100, 101)],
        *["a" * size for size in (99, 101, 100)],
        "é" * 80,
        "b" * 60,
        "b" * 60,
        long_text + long_text[500:900],
        long_text[:700_000] + "!" + long_text[700_000:],
    ]
    actual_df = find_repeats(make_documents(spark, texts).repartition(3))
    assert collect_sorted_rows(actual_df, "doc_id", "removed", "kept") == list(
        reference_substring_dedup(texts, 100)
    )


@pytest.mark.parametrize("width", [3, 40])
def test_matches_reference_with_skewed_anchors_and_low_memory(spark, width):
    rng = random.Random(width)
    phrases = ["".join(rng.choices("abé", k=rng.randint(1, 50))) for _ in range(6)]
    texts = [
        "".join(rng.choices([*phrases, *"xyz"], k=rng.randint(0, 9))) for _ in range(90)
    ]
    texts += [texts[3]] * 45
    sharding = ShardingConfig(
        shard_bytes=2000, crowd=4, memory=MemoryBudget(max_bytes=1024, block=512)
    )
    actual_df = find_repeats(make_documents(spark, texts), width, sharding)
    assert collect_sorted_rows(actual_df, "doc_id", "removed", "kept") == list(
        reference_substring_dedup(texts, width)
    )


def test_preserves_valid_utf8_and_handles_nulls_and_duplicate_rows(spark):
    # In UTF-8, the characters after the shared text have the same first byte, and those before it the same last byte.
    shared = generate_prose(1, 30)
    rows = [
        *[(1, f"©{shared}é one")] * 2,
        (2, f"two é{shared}è two"),
        (None, shared),
        (3, None),
    ]
    cleaned_df = remove_repeats(with_conflicting_columns(table(spark, rows)))
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (None, ""),
        *rows[:2],
        (2, "two  two"),
        (3, None),
    ]
    assert_columns_preserved(cleaned_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(find_repeats(table(spark, []))) == []
