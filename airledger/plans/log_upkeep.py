"""Jobs that list, validate, stage, compact and export the play log. None of them modifies the log."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from airledger import schemas
from airledger.functions.fields import DEFAULT_YEAR, Year
from airledger.operators import records
from airledger.plans.load import prepare_batch
from airledger.runtime import materialize
from airledger.sources.play_log import scan_play_log
from airledger.sources.staging import LoadResult, Staging
from airledger.sources.table import Table
from airledger.sources.warehouse import quarantine_table

logger = logging.getLogger(__name__)


def run_list(spark: SparkSession, log_path: str, listing_path: str) -> Table:
    """Write a listing of the log. Rows are sorted by ``seq`` when the files are read in filename order."""
    listing = Table(spark, listing_path, schemas.LISTING)
    n_records = listing.replace(records.list_plays(scan_play_log(spark, log_path)))
    logger.info("listed %d records in %s", n_records, listing_path)
    return listing


def run_validate(
    spark: SparkSession,
    log_path: str,
    quarantine_path: str,
    *,
    year: Year = DEFAULT_YEAR,
    strict: bool = False,
) -> DataFrame:
    """Quarantine the records that a load would reject and return their validation errors.

    With ``strict``, any invalid record raises ``InvalidRecords`` before anything is written.
    """
    batch = prepare_batch(
        records.validate_log_records(scan_play_log(spark, log_path), year),
        strict=strict,
    )
    n_rejected = quarantine_table(spark, quarantine_path).replace(batch.rejected)
    logger.info("%d of %d records are at fault", n_rejected, batch.n_records)
    return records.explode_validation_errors(batch.checked)


def _decode_and_quarantine(
    spark: SparkSession, log_path: str, quarantine_path: str
) -> DataFrame:
    """Decode the log once, quarantine the corrupt records and return the rest."""
    decoded = records.import_plays_json(
        scan_play_log(spark, log_path).select("seq", "payload")
    )
    decoded = materialize(
        decoded.withColumn("payload", when(col("corrupt"), col("payload")))
    )
    corrupt_records = decoded.filter("corrupt").withColumn("reason", lit("bad payload"))
    quarantine_table(spark, quarantine_path).replace(corrupt_records)
    return decoded.filter(~col("corrupt"))


def load_staging(
    spark: SparkSession, log_path: str, staging: Staging, quarantine_path: str
) -> LoadResult:
    """Overwrite the staging table with the log's records as unvalidated strings."""
    result = staging.load(_decode_and_quarantine(spark, log_path, quarantine_path))
    logger.info("staging: removed %d rows and wrote %d", *result)
    return result


def run_compact(
    spark: SparkSession, log_path: str, table_path: str, quarantine_path: str
) -> Table:
    """Write the log's distinct records to a columnar table partitioned by scan date."""
    table = Table(spark, table_path, schemas.COMPACT_LOG, partition_by="scan_date")
    decoded = _decode_and_quarantine(spark, log_path, quarantine_path)
    logger.info(
        "compacted to %d records", table.replace(records.compact_records(decoded))
    )
    return table


def write_json_lines(staged: DataFrame, output_path: str) -> DataFrame:
    """Write staged records to a new directory as JSON Lines and return the exported rows."""
    exported = materialize(records.export_plays_json(staged))
    exported.select("payload").write.text(str(output_path))
    return exported
