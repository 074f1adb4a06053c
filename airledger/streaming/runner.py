"""Run streaming queries with exactly-once writes to tables.

Spark may replay a micro-batch after a restart. To make writes idempotent, each table commits a
stream's latest batch id atomically with that batch's rows and skips batches it has already committed.

These streams do not use watermarks, because late records must never be dropped.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airledger.runtime import scratch_scope
from airledger.sources.folder import Folder
from airledger.sources.table import MicroBatch

BatchHandler = Callable[[DataFrame, MicroBatch], object]


def start_stream(
    df: DataFrame,
    batch_handler: BatchHandler,
    checkpoint_path: str,
    *,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream, or resume it from ``checkpoint_path``, passing each micro-batch to ``batch_handler``.

    ``every`` is the trigger interval, such as '5 minutes'. If omitted, the query processes all available
    data and stops. A micro-batch's scratch tables are removed as soon as it has been processed.
    """
    checkpoint_dir = Folder(df.sparkSession, checkpoint_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(checkpoint_dir.read_text("metadata"))["id"]
        with scratch_scope():
            batch_handler(batch_df, MicroBatch(stream_id, batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir.path)
        .trigger(**trigger)
        .start()
    )
