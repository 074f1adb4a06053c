"""Replay a stored table through streaming jobs in chunks, as in a backfill."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from airledger.sources.table import Table


def split_into_deliveries(
    df: DataFrame, key: str, n_deliveries: int
) -> list[DataFrame]:
    """Split ``df`` into contiguous ranges of a non-null ``key`` that together cover every row."""
    quantiles = [i / n_deliveries for i in range(1, n_deliveries + 1)]
    upper_bounds = df.agg(percentile_approx(key, quantiles, 100)).first()[0] or []
    above_bounds = [
        lit(True),
        *[col(key) > bound for bound in upper_bounds[:-1]],
        lit(False),
    ]
    return [
        df.filter(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(above_bounds)
    ]


def replay(
    df: DataFrame,
    key: str,
    target: Table,
    *query_factories: Callable[[], StreamingQuery],
    n_deliveries: int = 3
) -> None:
    """Append ``df`` to ``target`` in chunks ordered by ``key``, resuming the streams after each chunk.

    The streams run concurrently. Each may consume the previous stream's output, so the downstream
    ones run once more at the end, sequentially, to catch up.
    """
    for chunk_df in split_into_deliveries(df, key, n_deliveries):
        target.append(chunk_df)
        for query in [start_query() for start_query in query_factories]:
            query.awaitTermination()
    for start_query in query_factories[1:]:
        start_query().awaitTermination()
