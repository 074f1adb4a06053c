"""Test the operators on the sample datasets against reference implementations and ground-truth labels."""

import hashlib
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from airledger.llm import queries
from tests import made_up
from tests.helpers import get_final_plan, sort_rows, collect_sorted_rows, run_sql
from tests.llm.test_quality_rules import reference_counts
from tests.llm.test_simhash import reference_simhash
from tests.llm.test_substring_dedup import reference_substring_dedup


def read_column_by_id(data_dir, table, column):
    """Return a dict mapping each row's id to its value in ``column``, ordered by id."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(sorted(zip(rows[0].to_pylist(), rows[column].to_pylist(), strict=True)))


@pytest.fixture(scope="module")
def texts(small_data):
    return read_column_by_id(small_data, "documents", "text")


def test_classifier_is_accurate_on_held_out_documents(spark, medium_data):
    labels = read_column_by_id(medium_data, "labels", "quality")
    scored = queries.quality_scores(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    held_out = [row for row in scored if row.held_out and row.doc_id in labels]
    confusion_matrix = Counter((labels[row.doc_id], row.predicted) for row in held_out)
    assert all(
        confusion_matrix[label, label] > 20 * confusion_matrix[label, 1 - label]
        for label in (0, 1)
    )


def test_quality_rules_match_reference_counts_and_labels(spark, medium_data):
    labels = read_column_by_id(medium_data, "labels", "quality")
    texts = read_column_by_id(medium_data, "documents", "text")
    verdicts = queries.quality_verdicts(spark, medium_data).collect()
    assert all(row[1:6] == reference_counts(texts[row.doc_id]) for row in verdicts)
    evaluated = [
        row for row in verdicts if row.doc_id in labels and not row.base_failed
    ]
    confusion_matrix = Counter((labels[row.doc_id], row.kept) for row in evaluated)
    assert all(
        confusion_matrix[label, label] > 20 * confusion_matrix[label, 1 - label]
        for label in (0, 1)
    )


def test_repeated_substrings(spark, small_data, texts):
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept),
            len(spans),
            hashlib.sha256(kept).hexdigest(),
        )
        for text, (_, spans, kept) in zip(
            texts.values(), reference_substring_dedup(texts.values(), 100), strict=True
        )
    ]
    assert [
        row[1:5]
        for row in collect_sorted_rows(
            queries.repeated_substring_report(spark, small_data)
        )
    ] == expected


def test_simhash_fingerprints(spark, small_data, texts):
    actual = collect_sorted_rows(
        queries.simhash_components(spark, small_data), "doc_id", "fingerprint"
    )
    assert actual == [
        (doc_id, f"{reference_simhash(text):016x}") for doc_id, text in texts.items()
    ]


def test_shard_sizes_and_checksums(spark, small_data, texts):
    actual = collect_sorted_rows(
        queries.shard_assignment(spark, small_data), "doc_id", "size", "text_crc32"
    )
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert actual == [
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded.items()
    ]


def test_packing_is_within_one_sequence_of_optimal(spark, small_data):
    pieces = queries.packed_pieces(spark, small_data).collect()
    assert (
        len({row.sequence_id for row in pieces})
        <= sum(row.length for row in pieces) / 4096 + 2
    )


def test_archived_pages_match_reference_sql(spark, small_data, tmp_path):
    bodies = list(read_column_by_id(small_data, "pages", "html").values())
    pages = [
        (page_id, None, html)
        for page_id, html in enumerate([*bodies, *bodies[:20], None, None])
    ]
    data_dir = made_up.write_data_set(tmp_path, {"pages": pages})
    columns, expected = run_sql(data_dir, queries.ARCHIVED_PAGES_SQL)
    actual_df = queries.archived_pages(spark, data_dir)
    assert (actual_df.columns, collect_sorted_rows(actual_df)) == (
        columns,
        sort_rows(expected),
    )


@pytest.mark.parametrize(
    "query", [queries.shard_assignment, queries.quality_verdicts, queries.source_mix]
)
def test_plan_has_no_python_udfs(spark, small_data, query):
    assert not re.search(
        "Python|Arrow|Pandas", get_final_plan(query(spark, small_data))
    )
