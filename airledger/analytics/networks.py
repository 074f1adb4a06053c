"""Simulcast detection and playlist similarity between stations."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
)

from airledger.analytics.airings import get_distinct_airings
from airledger.functions.hashing import fingerprint
from airledger.operators.graph import hops_to_root
from airledger.operators.joins import lookup
from airledger.operators.overlap import overlapping_pairs
from airledger.runtime import materialize, scratch_table, small_tasks

# Minimum shared airings for a simulcast, as a count and as a fraction of the smaller station's total.
MIN_SHARED_AIRINGS = 20
MIN_OVERLAP = Fraction(1, 10)

_STATION_COLUMN_RENAMES = {"owner_a": "station_a", "owner_b": "station_b"}


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    return ceil(size * fraction.numerator / fraction.denominator)


def _get_airing_slots(play: DataFrame) -> DataFrame:
    slot = struct("contentid", "playtime")
    with small_tasks(play.sparkSession):
        return materialize(
            get_distinct_airings(play).select(
                col("station").alias("owner"), slot.alias("item")
            )
        )


def _min_simulcast_overlap(smaller: Column, _larger: Column) -> Column:
    return greatest(lit(MIN_SHARED_AIRINGS), _ceil_fraction(smaller, MIN_OVERLAP))


def simulcast_pairs(play: DataFrame) -> DataFrame:
    """Return pairs of stations that air the same songs at the same times."""
    with small_tasks(play.sparkSession):
        pairs = overlapping_pairs(
            _get_airing_slots(play), _min_simulcast_overlap
        ).withColumnsRenamed(_STATION_COLUMN_RENAMES)
    return pairs.withColumn("overlap", col("n_shared") / least("n_a", "n_b"))


def simulcast_networks(play: DataFrame) -> DataFrame:
    """Group simulcasting stations into connected components, each labeled with its first station.

    Stations with identical airings have the same edges, so only one representative is compared.
    This keeps a feed with thousands of exact relays from producing millions of pairs.
    """
    slots = _get_airing_slots(play)
    feeds = slots.groupBy("owner").agg(fingerprint("item").alias("feed"))
    eligible_feeds = feeds.filter(col("feed.size") >= MIN_SHARED_AIRINGS)
    representatives = eligible_feeds.groupBy("feed").agg(F.min("owner").alias("node"))
    stations = scratch_table(
        lookup(feeds, representatives, "feed", "left").select("owner", "node")
    )

    representative_slots = lookup(
        slots, stations.filter(col("owner") == col("node")), "owner", "semi"
    )
    with small_tasks(play.sparkSession):
        edges = overlapping_pairs(representative_slots, _min_simulcast_overlap).select(
            "owner_a", "owner_b"
        )
    is_relay = (col("owner") != col("node")).cast("int")
    memberships = lookup(stations, hops_to_root(edges), "node", "left").select(
        col("owner").alias("station"),
        coalesce("root", "node", "owner").alias("network"),
        greatest("hops", is_relay, lit(0)).alias("hops"),
    )
    network_sizes = memberships.groupBy("network").agg(count("*").alias("network_size"))
    return lookup(memberships, network_sizes, "network").select(
        "station", "network", "network_size", "hops"
    )


def similar_stations(
    play: DataFrame, min_jaccard: Fraction = Fraction(2, 5)
) -> DataFrame:
    """Return all station pairs whose song sets have a Jaccard similarity of at least ``min_jaccard``."""
    station_songs = materialize(
        play.filter(col("contentid").isNotNull())
        .select(col("station").alias("owner"), col("contentid").alias("item"))
        .distinct()
    )
    min_shared_fraction = min_jaccard / (1 + min_jaccard)
    pairs = overlapping_pairs(
        station_songs,
        least_shared=lambda size_a, size_b: _ceil_fraction(
            size_a + size_b, min_shared_fraction
        ),
        smallest_partner=lambda size: _ceil_fraction(size, min_jaccard),
    )
    jaccard = col("n_shared") / (col("n_a") + col("n_b") - col("n_shared"))
    return (
        pairs.withColumn("jaccard", jaccard)
        .withColumnsRenamed(_STATION_COLUMN_RENAMES)
        .drop("n_a", "n_b")
    )
