"""Station programming reports: song rotation, playlist turnover and format changes.

Window partitions hold one row per day or week, or a single period for one key, so their size is
bounded by the date range rather than by a station's airplay volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    explode,
    lag,
    median,
    sqrt,
    struct,
    to_date,
    trunc,
    unix_date,
    when,
)

from airledger.analytics.airings import count_airings, get_distinct_airings
from airledger.functions.clock import epoch_micros, span, week_start
from airledger.operators.joins import lookup
from airledger.operators.ordering import top_per_group
from airledger.runtime import materialize

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_DAY = 1440 * _MICROS_PER_MINUTE


def song_rotation(play: DataFrame) -> DataFrame:
    """Compute repeat intervals and peak 24-hour airings for songs a station aired at least twice.

    Airings are partitioned by month, with the next month's first day duplicated so that 24-hour
    windows are complete. Gaps across months come from each month's first and last airing. The median
    stores a count per distinct gap, and gaps that sum to a fixed duration have few distinct values.
    """
    key_cols = ["station", "contentid"]
    playtime = col("playtime")

    def truncate_to_month(timestamp: Column) -> Column:
        return trunc(to_date(timestamp), "month")

    months = array_distinct(
        array(truncate_to_month(playtime), truncate_to_month(playtime - span(days=1)))
    )
    month_window = Window.partitionBy(*key_cols, "month").orderBy("micros")
    within_month_gaps = materialize(
        get_distinct_airings(play)
        .select(
            *key_cols,
            playtime,
            epoch_micros(playtime).alias("micros"),
            explode(months).alias("month"),
        )
        .withColumns(
            {
                "gap": col("micros") - lag("micros").over(month_window),
                "n_24h": count("*").over(
                    month_window.rangeBetween(0, _MICROS_PER_DAY - 1)
                ),
            }
        )
        .filter(col("month") == truncate_to_month(playtime))
        .drop("playtime")
    )
    previous_airing = lag("last").over(Window.partitionBy(*key_cols).orderBy("month"))
    cross_month_gaps = (
        within_month_gaps.groupBy(*key_cols, "month")
        .agg(F.min("micros").alias("first"), F.max("micros").alias("last"))
        .select(*key_cols, (col("first") - previous_airing).alias("gap"))
    )
    return (
        within_month_gaps.unionByName(cross_month_gaps, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            count("n_24h").alias("n_airings"),
            (F.min("gap") / _MICROS_PER_MINUTE).alias("min_gap_minutes"),
            (median("gap") / _MICROS_PER_MINUTE).alias("median_gap_minutes"),
            F.max("n_24h").alias("peak_24h"),
        )
        .filter(col("n_airings") > 1)
    )


def playlist_turnover(play: DataFrame) -> DataFrame:
    """Compare each station's weekly playlist with its previous one and compute its top-10 airing share."""
    key_cols = ["station", "week_start"]
    playlists = materialize(
        count_airings(
            play, "station", week_start("playtime").alias("week_start"), "contentid"
        )
    )
    last_aired = lag("week_start").over(
        Window.partitionBy("station", "contentid").orderBy("week_start")
    )
    prior_weeks_window = (
        Window.partitionBy("station")
        .orderBy(unix_date("week_start"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    def count_songs_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n_songs")).otherwise(0))

    turnover = (
        playlists.withColumn("last_aired", last_aired)
        .groupBy(*key_cols, "last_aired")
        .agg(count("*").alias("n_songs"), F.sum("n_airings").alias("n_airings"))
        .withColumn("previous_week", F.max("week_start").over(prior_weeks_window))
        .groupBy(*key_cols, "previous_week")
        .agg(
            F.sum("n_songs").alias("n_songs"),
            count_songs_if(col("last_aired") == col("previous_week")).alias("n_kept"),
            count_songs_if(col("last_aired").isNull()).alias("n_debuts"),
            F.sum("n_airings").alias("n_airings"),
        )
        .withColumn(
            "n_earlier",
            lag("n_songs", 1, 0).over(
                Window.partitionBy("station").orderBy("week_start")
            ),
        )
    )
    top_ten = top_per_group(playlists, key_cols, [desc("n_airings")], 10, "place")
    top_airings = top_ten.groupBy(*key_cols).agg(F.sum("n_airings").alias("n_top"))
    return lookup(turnover, top_airings, key_cols).select(
        *key_cols,
        "previous_week",
        "n_songs",
        (col("n_songs") - col("n_kept")).alias("n_added"),
        "n_kept",
        (col("n_earlier") - col("n_kept")).alias("n_dropped"),
        "n_debuts",
        (col("n_top") / col("n_airings")).alias("top10_share"),
    )


def format_flips(play: DataFrame, min_airings: int = 100) -> DataFrame:
    """Find each station's change point: the date that splits its airings into the least similar periods.

    If a song has b airings before the date and t in total, cosine similarity needs only the sums of
    b*b, b*t and t*t over songs. These are accumulated from daily deltas, which avoids a cross join
    of songs and dates.
    """
    daily_counts = count_airings(
        play, "station", "contentid", to_date("playtime").alias("change_date")
    )
    song_window = Window.partitionBy("station", "contentid")
    n_airings = col("n_airings")
    daily_deltas = (
        daily_counts.withColumns(
            {
                "b": F.sum(n_airings).over(song_window.orderBy("change_date"))
                - n_airings,
                "t": F.sum(n_airings).over(song_window),
            }
        )
        .groupBy("station", "change_date")
        .agg(
            F.sum(n_airings).alias("n"),
            F.sum(n_airings.cast("double") * (2 * col("b") + n_airings)).alias("bb"),
            F.sum(n_airings.cast("double") * col("t")).alias("bt"),
        )
    )
    station_window = Window.partitionBy("station")
    prior_days_window = station_window.orderBy("change_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    candidate_splits = daily_deltas.select(
        "station",
        "change_date",
        F.sum("n").over(prior_days_window).alias("n_before"),
        (F.sum("n").over(station_window) - F.sum("n").over(prior_days_window)).alias(
            "n_after"
        ),
        F.sum("bb").over(prior_days_window).alias("bb"),
        F.sum("bt").over(prior_days_window).alias("bt"),
        F.sum("bt").over(station_window).alias("tt"),
    ).filter((col("n_before") >= min_airings) & (col("n_after") >= min_airings))

    # Divide whole numbers only once, so equal cosines compare equal and ties go to the earliest date.
    bb, bt, tt = col("bb"), col("bt"), col("tt")
    similarity = sqrt((bt - bb) * (bt - bb) / (bb * (tt - 2 * bt + bb))).alias(
        "similarity"
    )
    return (
        candidate_splits.groupBy("station")
        .agg(
            F.min(struct(similarity, "change_date", "n_before", "n_after")).alias(
                "flip"
            )
        )
        .select(
            "station",
            "flip.change_date",
            "flip.similarity",
            "flip.n_before",
            "flip.n_after",
        )
    )
