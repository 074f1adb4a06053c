"""Reader for the list of stations to scrape."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, regexp_replace

from airledger import schemas
from airledger.operators.ordering import assign_sequence
from airledger.runtime import scratch_table


def scan_stations(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(line_no, station)`` from a text file, or from a table whose path ends in .parquet.

    Accepts LF or CRLF line endings; the final one is optional. Blank, padded and duplicate lines are preserved.
    """
    if str(path).rstrip("/").endswith(".parquet"):
        return spark.read.schema(schemas.STATION_LIST).parquet(str(path))
    lines = spark.read.text(str(path), lineSep="\n").select(
        regexp_replace("value", r"\r\z", "").alias("station"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place_in_block"),
    )
    order_by = ["file_path", "file_block_start", "place_in_block"]
    # Materialize the list for accurate size statistics, so Spark can broadcast it and avoid shuffling the pages.
    return scratch_table(
        assign_sequence(lines, order_by, "line_no").select("line_no", "station")
    )
