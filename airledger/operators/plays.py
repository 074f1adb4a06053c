"""Append to and deduplicate the play table. All key comparisons are null-safe."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    min_by,
    shiftright,
    size,
    xxhash64,
    zeroifnull,
)

from airledger.operators.joins import find_hot_keys, anti_join_stored, salted_lookup
from airledger.operators.ordering import assign_sequence
from airledger.runtime import materialize, write_with_metrics
from airledger.schemas import PLAY_KEY, SCAN_KEY

_ROWS_PER_RANGE = 1_000_000
_SMALL_BATCH_ROWS = 50_000
_FEW_PLAYS = 50_000
_MAX_SUSPECT_SCANS = 2_000_000


def assign_surrogate_ids(df: DataFrame, last_id: int) -> DataFrame:
    """Assign sequential ids after ``last_id`` in log order. ``seq`` must be unique."""
    return assign_sequence(df, ["seq"], "id", after=last_id)


def append_plays(play: DataFrame, records: DataFrame, last_id: int) -> DataFrame:
    """Return the play table with every record appended under a new id, including duplicates."""
    new_plays = assign_surrogate_ids(records.select("seq", *PLAY_KEY), last_id)
    return play.select("id", *PLAY_KEY).unionByName(new_plays.select("id", *PLAY_KEY))


def missing_plays(
    records: DataFrame, play: DataFrame, n_records: int | None = None
) -> DataFrame:
    """Return one row per key in ``records`` but not in ``play``, with its lowest ``seq`` and row count.

    The aggregation and the anti join share one shuffle of the records. If ``n_records`` shows that the
    batch is small enough to broadcast, the stored plays are scanned without being shuffled.
    """
    keys = records.groupBy(*PLAY_KEY).agg(
        F.min("seq").alias("seq"), count("*").alias("n_staged")
    )
    if n_records is not None and n_records <= _SMALL_BATCH_ROWS:
        return anti_join_stored(keys, play, PLAY_KEY)
    return keys.join(play.select(*PLAY_KEY).distinct(), list(PLAY_KEY), "anti")


def in_scan_order(
    play: DataFrame, n_rows: int, step: Callable[[DataFrame], DataFrame], *, hot: bool
) -> DataFrame:
    """Apply ``step``, an aggregation by play key, and return the result range-partitioned by scan time.

    The aggregation and a later write by scan date share one shuffle. If any key is ``hot``, ``step``
    runs before the repartition, so that map-side aggregation reduces the skew.
    """
    n_partitions = max(
        play.sparkSession.sparkContext.defaultParallelism, n_rows // _ROWS_PER_RANGE + 1
    )
    partitioned = (step(play) if hot else play).repartitionByRange(
        n_partitions, *PLAY_KEY
    )
    return partitioned if hot else step(partitioned)


def first_play_ids(play: DataFrame) -> DataFrame:
    """Return the lowest ``id`` and the row count ``n_copies`` for each play key."""
    return play.groupBy(*PLAY_KEY).agg(
        F.min("id").alias("id"), count("*").alias("n_copies")
    )


def dedup_plays(
    play: DataFrame, keys: Sequence[str] = PLAY_KEY, carried: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the lowest id per key. By default, an airing seen by two scans keeps both rows.

    ``carried`` lists additional columns to retain from that row.
    """
    non_key_exprs = [
        min_by(name, "id").alias(name)
        for name in (*PLAY_KEY, *carried)
        if name not in keys
    ]
    return (
        play.groupBy(*keys)
        .agg(F.min("id").alias("id"), *non_key_exprs)
        .select("id", *PLAY_KEY, *carried)
    )


def dedup_stored_plays(play: DataFrame, n_rows: int) -> DataFrame:
    """Apply :func:`dedup_plays` to plays clustered by scan date, preserving that clustering.

    A scan has no duplicates if its plays all have distinct two-byte digests, so its rows skip the shuffle.
    Only the remaining scans are shuffled and compared on the full key. Falls back to a full shuffle if the
    table is small or has too many candidate scans to broadcast their hashes.
    """

    def dedup_with_shuffle(df: DataFrame, n_input_rows: int) -> DataFrame:
        return in_scan_order(
            df, n_input_rows, dedup_plays, hot=bool(find_hot_keys(df, PLAY_KEY))
        )

    if n_rows <= _FEW_PLAYS:
        return dedup_with_shuffle(play, n_rows)
    scan_hash = xxhash64(*SCAN_KEY)
    digest = shiftright(xxhash64(*PLAY_KEY), 48).cast("smallint")
    scan_stats = play.groupBy(scan_hash.alias("scan")).agg(
        count("*").alias("n_plays"), size(collect_set(digest)).alias("n_digests")
    )
    metric_exprs = {"n_scans": count("*"), "n_plays": zeroifnull(F.sum("n_plays"))}
    candidate_scans, metrics = write_with_metrics(
        materialize, scan_stats.filter("n_digests < n_plays"), **metric_exprs
    )
    if metrics["n_scans"] > _MAX_SUSPECT_SCANS:
        return dedup_with_shuffle(play, n_rows)
    hashes = broadcast(candidate_scans.select("scan"))
    unique, candidates = (
        play.join(hashes, scan_hash == col("scan"), how) for how in ("anti", "semi")
    )
    return unique.select("id", *PLAY_KEY).unionByName(
        dedup_with_shuffle(materialize(candidates), metrics["n_plays"])
    )


def duplicate_plays(play: DataFrame) -> DataFrame:
    """Return the rows that :func:`dedup_plays` drops, each with the surviving row's id as ``kept_id``."""
    duplicate_keys = first_play_ids(play).filter(col("n_copies") > 1)
    survivors = duplicate_keys.select(*PLAY_KEY, col("id").alias("kept_id"))
    return (
        salted_lookup(play, survivors, PLAY_KEY, find_hot_keys(play, PLAY_KEY))
        .filter(col("id") != col("kept_id"))
        .select("id", "kept_id", *PLAY_KEY)
    )
