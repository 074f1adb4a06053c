from collections import Counter

import pytest

import corpus_pipeline
from airledger.runtime import scratch_table, shared_dir
from airledger.sources.folder import Folder
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_prose,
    table,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark):
    footer = generate_prose("footer", 200)
    single_line = generate_prose("line", 2000).replace("\n", " ")
    clean_rows = [
        (n, f"{generate_prose(n, 300)}\n{footer}", "abc"[n % 3]) for n in range(30)
    ]
    rows = [
        *clean_rows,
        clean_rows[0],
        (30, generate_prose(30, 300).upper(), "a"),
        (31, clean_rows[4][1], "a"),
        (32, single_line, None),
        (33, f"{single_line} Amen.", None),
        *[(None, text, "b") for text in EDGE_CASE_TEXTS],
    ]
    docs = input_df = with_conflicting_columns(table(spark, rows))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = scratch_table(stage(spark, docs, "unused"))
        results.append(docs.collect())

    filtered, line_deduped, near_deduped, mixed, packed = (
        Counter(row.doc_id for row in result) for result in results
    )
    assert set(filtered) == {*range(30), 31, 32, 33}
    assert set(line_deduped) == set(filtered) - {31}
    assert {row.doc_id for row in results[1] if footer in row.text} == {0}
    assert near_deduped == Counter([*range(30), 32])
    assert set(mixed) < set(near_deduped) and set(mixed.values()) == {1, 2}
    assert Counter(row.doc_id for row in results[-1] if row.piece == 0) == mixed
    assert set(packed) == set(mixed)
    assert_columns_preserved(results[-2])


def test_run_fills_sequences_and_deletes_intermediate_tables(spark, small_data):
    shared_folder = Folder(spark, shared_dir(spark))
    n_tables = len(shared_folder.names("step-*"))
    lengths_df = (
        corpus_pipeline.run(spark, small_data).groupBy("sequence_id").sum("length")
    )
    assert len(shared_folder.names("step-*")) == n_tables + 1
    lengths = [length for _, length in collect_sorted_rows(lengths_df)]
    assert max(lengths) == 4096
    assert len(lengths) <= sum(lengths) / 4096 + 2


def test_corpus_without_prose_produces_no_sequences(spark, tmp_path):
    table(spark, enumerate(EDGE_CASE_TEXTS)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []


@pytest.mark.parametrize(
    ("name", "expected_ids"),
    [
        ("quality_rules", [None, 3, 3]),
        ("line_dedup", [1, 2, 3, 3]),
        ("simhash_near_dedup", [1, 3]),
        ("source_mixing", None),
        ("best_fit_packing", [None, 1, 2, 3, 3]),
    ],
)
def test_each_stage_handles_nulls_and_duplicate_rows_in_isolation(
    spark, name, expected_ids
):
    text = generate_prose(1, 100)
    docs = with_conflicting_columns(
        table(spark, [(1, None), (2, ""), (3, text), (3, text), (None, text)])
    )
    ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            dict(corpus_pipeline.STAGES)[name](spark, docs, ""), "doc_id"
        )
    ]
    if expected_ids is None:
        # The target is 450 words, so either the duplicated row or the null-id row is sampled twice.
        assert ids in ([None, 3, 3, 3, 3], [None, None, 3, 3])
    else:
        assert ids == expected_ids
