"""Queries that run each operator on a full table of a dataset and return a compact report.

A dataset is a directory containing ``documents.parquet``, ``labels.parquet`` and ``pages.parquet``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha1, sha2, size

from airledger.llm import (
    line_dedup,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    warc,
)
from airledger.llm.documents import to_utf8
from airledger.llm.substring_dedup import find_repeats
from airledger.llm.tokens import TokenizerConfig, tokenize_documents
from airledger.runtime import scratch_dir
from airledger.sources.folder import Folder

N_SHARDS = 24
SEQUENCE_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_SCORE_THRESHOLD = 0.3

_FOLDS = 5
_ID_BYTES = 8
_SMALL_TABLE_BYTES = 16 << 20


def read(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table, repartitioning it across all cores if it is small enough to run as a single task."""
    location = Folder(spark, data_dir) / f"{table_name}.parquet"
    df = spark.read.parquet(location.path)
    if location.n_bytes() > _SMALL_TABLE_BYTES:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, df[0])


def word_tokenization(tokenizer_dir: str | None = None) -> TokenizerConfig:
    """Return the config for the word-level BPE vocabulary in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return TokenizerConfig(path, end_id=1, word_by_word=True)


def documents_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks of lines across the corpus and return each document with the amount removed."""
    return line_dedup.remove_repeated_chunks(read(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model and score every document. One fifth of them are held out from training."""
    documents = read(spark, data_dir).select("doc_id", "text")
    held_out = crc32(col("doc_id").cast("string")) % _FOLDS == 0
    labels = (
        read(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    model = quality_classifier.fit_quality_model(documents, labels)
    return quality_classifier.score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted"),
        "n_passages",
        "key_passage",
        "key_weight",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, stored size and text checksum.

    Shards are balanced by row count. Adding a shard redistributes all rows, so ``grown_shard`` is null.
    """
    summary = read(spark, data_dir).select(
        "doc_id",
        (length(to_utf8("text")).cast("long") + _ID_BYTES).alias("size"),
        crc32(to_utf8("text")).alias("text_crc32"),
    )
    return sharding.assign_shards(summary, N_SHARDS).select(
        *summary.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    pieces = tokenize_documents(
        read(spark, data_dir), word_tokenization(), SEQUENCE_TOKENS
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def repeated_substring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in previously seen 100-byte substrings, and a digest of the remainder."""
    n_bytes = length(to_utf8("text")).cast("long")
    return find_repeats(read(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "removed",
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(payload_bytes >= 1000 AND page_id < latest, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', latest, NULL) AS refers_to
FROM (SELECT *, max(page_id) OVER (PARTITION BY payload) AS latest
      FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in a scratch directory, read it back and summarise each record."""
    path = scratch_dir(spark, "archive")
    warc.write_archive(read(spark, data_dir, "pages"), path)
    return warc.read_archive(spark, path).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances to the nearest language, and quality rule outcome."""
    return quality_rules.evaluate_quality_rules(
        read(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicate_groups(read(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document for a mix sized at 150% of the corpus."""
    documents = read(spark, data_dir)
    return mixing.mix_sources(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "source",
        "rate",
        "copies",
    )
