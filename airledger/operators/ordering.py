"""Order-dependent operators that avoid sorting a whole table or a hot key in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    last,
    lead,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    to_date,
    when,
)

from airledger.operators.joins import lookup
from airledger.runtime import materialize, create_small_df


def assign_sequence(
    df: DataFrame, order_by: Sequence[str | Column], output_column: str, after: int = 0
) -> DataFrame:
    """Number the rows ``after + 1``, ``after + 2``, ... sorted by ``order_by``, which should be unique.

    Rows are range-partitioned and each partition is numbered in parallel. The partitions are
    checkpointed so that task retries cannot change their boundaries after they have been counted.
    """
    position_columns = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    indexed = materialize(df.orderBy(*order_by).withColumns(position_columns))
    partition_stats = (
        indexed.groupBy("_slice").agg(F.min("_place"), count("*")).collect()
    )

    offsets, next_number = {}, after + 1
    for partition_id, first_row_id, n_rows in sorted(partition_stats):
        offsets[partition_id] = next_number - first_row_id
        next_number += n_rows
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return indexed.withColumn(
        output_column, expr(f"_place + array({offsets_sql})[_slice]")
    ).drop("_slice", "_place")


def forward_fill(df: DataFrame, order_by: str, columns: Sequence[str]) -> DataFrame:
    """Forward-fill nulls in string ``columns``, sorted by ``order_by``. Leading nulls become ''.

    Each range partition is filled independently, seeded with the last non-null values from the
    preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(order_by).withColumn("_slice", spark_partition_id())
    )
    last_value_exprs = [
        max_by(name, when(col(name).isNotNull(), col(order_by))) for name in columns
    ]
    partition_last_values = (
        partitioned.groupBy("_slice").agg(*last_value_exprs).collect()
    )

    seed_rows, fill_values = [], [""] * len(columns)
    for partition_id, *last_values in sorted(partition_last_values):
        seed_rows.append((partition_id, fill_values))
        fill_values = [
            old if new is None else new
            for old, new in zip(fill_values, last_values, strict=True)
        ]

    window = (
        Window.partitionBy("_slice")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    window_fills = {name: last(name, ignorenulls=True).over(window) for name in columns}
    seed_fills = {
        name: coalesce(name, col("_carried")[i]) for i, name in enumerate(columns)
    }
    # One row per shuffle partition.
    partition_seeds = create_small_df(
        df.sparkSession, seed_rows, "_slice INT, _carried ARRAY<STRING>"
    )
    return (
        partitioned.withColumns(window_fills)
        .join(broadcast(partition_seeds), "_slice")
        .withColumns(seed_fills)
        .select(*df.columns)
    )


def with_previous_time(events: DataFrame, key: str, time_column: str) -> DataFrame:
    """Add each key's ``previous`` timestamp to distinct ``(key, time_column)`` rows; null for its first.

    Windows are partitioned by key and day to limit skew from hot keys. Each day's last timestamp
    is copied into the key's next active day so the lag works across day boundaries.
    """
    with_day = events.select(key, time_column, to_date(time_column).alias("_day"))
    boundary_rows = (
        with_day.groupBy(key, "_day")
        .agg(F.max(time_column).alias(time_column))
        .withColumn("_day", lead("_day").over(Window.partitionBy(key).orderBy("_day")))
    )
    return (
        with_day.unionByName(boundary_rows)
        .withColumn(
            "previous",
            lag(time_column).over(Window.partitionBy(key, "_day").orderBy(time_column)),
        )
        .filter(col("_day") == to_date(time_column))
        .drop("_day")
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Keep each group's first ``n`` rows sorted by ``order_by``, ranked from 1 in ``rank_column``.

    Spark applies the limit in every task before the shuffle, so no task receives an entire large group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(col(rank_column) <= n)


def rank_in_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    rank_column: str,
) -> DataFrame:
    """Rank each group's rows from 1, sorted by ``order_by``, distributing large groups across tasks."""
    numbered = assign_sequence(df, [*keys, *order_by], rank_column)
    group_starts = numbered.groupBy(*keys).agg(F.min(rank_column).alias("_first"))
    ranked = lookup(numbered, group_starts, keys).withColumn(
        rank_column, col(rank_column) - col("_first") + 1
    )
    return ranked.drop("_first")
