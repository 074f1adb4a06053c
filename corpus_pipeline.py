"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Results
are written as Parquet to the shared directory, so losing an executor recomputes at most part of one stage.

Every stage accepts any documents DataFrame, even an empty one, and never truncates long texts. Null ids
sort last, and a hash breaks ties between texts with the same id. All stages except the last preserve
their input columns, regardless of column names.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airledger.llm import line_dedup, mixing, packing, quality_rules, simhash
from airledger.llm.queries import (
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    read,
    word_tokenization,
)
from airledger.runtime import discard, scratch_result
from airledger.session import build_session


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short (including null and empty), too repetitive or not prose."""
    return quality_rules.filter_by_quality_rules(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate blocks of lines across the corpus and drop documents that become empty.

    Null, blank and short single-line texts are unchanged. Identical rows are not matched against each other.
    """
    return line_dedup.drop_repeated_chunks(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Null and blank texts form a single cluster."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, sampling each document at most twice.

    Null is treated as its own source, and texts without words are excluded.
    """
    return mixing.resample(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, assigned sequence and offset for every chunk of every document copy.

    A null or empty text produces only the end token.
    """
    return packing.pack_documents(docs, word_tokenization(), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_prose),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's ``documents`` table and return the final stage's output.

    A stage's intermediate tables and materialized input are deleted as soon as its output is written.
    """
    docs, previous_outputs = read(spark, sf_dir), []
    for _, stage in STAGES:
        docs = scratch_result(spark, partial(stage, spark, docs, sf_dir))
        discard(*previous_outputs)
        previous_outputs = [docs]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new Parquet folder for the sequences")
    arguments = parser.parse_args()
    packing.assemble_sequences(run(build_session(), arguments.data_dir)).write.parquet(
        arguments.output
    )
