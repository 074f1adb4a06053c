"""Airplay charts and aggregates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    get,
    grouping_id,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from airledger.analytics.airings import (
    count_airings,
    get_artist_names,
    get_timed_plays,
    build_song_catalog,
    get_song_artist_links,
)
from airledger.functions.clock import span, week_start
from airledger.operators.joins import lookup
from airledger.operators.ordering import rank_in_group, top_per_group
from airledger.runtime import scratch_table, small_tasks


def weekly_song_chart(play: DataFrame, song: DataFrame, size: int = 100) -> DataFrame:
    """Return each week's most aired songs with their previous week's rank, even if outside the chart."""
    weekly_counts = (
        count_airings(
            play, week_start("playtime").alias("week_start"), "contentid", "station"
        )
        .groupBy("week_start", "contentid")
        .agg(F.sum("n_airings").alias("n_airings"), count("*").alias("n_stations"))
    )
    sort_cols = [desc("n_airings"), desc("n_stations"), "contentid"]
    ranked = rank_in_group(weekly_counts, ["week_start"], sort_cols, "chart_rank")
    previous_ranks = ranked.select(
        date_add("week_start", 7).alias("week_start"),
        "contentid",
        col("chart_rank").alias("previous_rank"),
    )
    weeks_on_chart = row_number().over(
        Window.partitionBy("contentid").orderBy("week_start")
    )
    return (
        ranked.filter(col("chart_rank") <= size)
        .join(previous_ranks, ["week_start", "contentid"], "left")
        .join(build_song_catalog(song), "contentid", "left")
        .select(
            "week_start",
            "contentid",
            col("chart_rank").cast("int"),
            "title",
            "n_airings",
            "n_stations",
            col("previous_rank").cast("int"),
            weeks_on_chart.alias("weeks_on_chart"),
        )
    )


def station_top_artists(
    play: DataFrame, song: DataFrame, artist: DataFrame, size: int = 10
) -> DataFrame:
    """Return each station's most aired artists with their share of its total airings."""
    per_song = count_airings(play, "station", "contentid")
    per_artist = (
        lookup(per_song, get_song_artist_links(song, artist), "contentid")
        .groupBy("station", "artistid")
        .agg(F.sum("n_airings").alias("n_airings"), count("*").alias("n_songs"))
    )
    sort_cols = [desc("n_airings"), "artistid"]
    top_artists = top_per_group(per_artist, ["station"], sort_cols, size, "artist_rank")
    station_totals = count_airings(play, "station").withColumnRenamed(
        "n_airings", "n_all"
    )
    return (
        lookup(top_artists, station_totals, "station")
        .join(get_artist_names(artist), "artistid")
        .select(
            "station",
            "artist_rank",
            "artistid",
            "artist_name",
            "n_airings",
            "n_songs",
            (col("n_airings") / col("n_all")).alias("share"),
        )
    )


def airplay_rollup(play: DataFrame) -> DataFrame:
    """Compute exact counts per station and day, per station, per day and overall.

    Rows are pre-aggregated to songs and scans per station and day to limit the cube's fan-out.
    """
    timed_plays = get_timed_plays(play).withColumn("play_date", to_date("playtime"))
    group_cols = ["station", "play_date"]
    level_names = array(*map(lit, ("station_day", "station", "day", "all")))
    level = get(level_names, grouping_id().cast("int")).alias("level")
    song_counts = (
        timed_plays.groupBy(*group_cols, "contentid")
        .agg(count("*").alias("n_rows"), count_distinct("playtime").alias("n_airings"))
        .cube(*group_cols)
        .agg(
            level,
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_airings").alias("n_airings"),
            count_distinct("contentid").alias("n_songs"),
        )
    )
    scan_counts = (
        timed_plays.select(*group_cols, "scantime")
        .distinct()
        .cube(*group_cols)
        .agg(level, count_distinct("station", "scantime").alias("n_scans"))
    )
    totals = lookup(song_counts, scan_counts, ["level", *group_cols])
    with small_tasks(play.sparkSession):
        return scratch_table(
            totals.select(
                "level", *group_cols, "n_rows", "n_airings", "n_songs", "n_scans"
            )
        )


def song_spread(play: DataFrame) -> DataFrame:
    """Return the first station to air each song and how quickly other stations adopted it.

    A popular song can air on every station, so a full sort per song is avoided. Daily counts locate
    the day of the median adoption, and timestamps then only need sorting within that day.
    """
    adoptions = (
        get_timed_plays(play)
        .groupBy("contentid", "station")
        .agg(F.min("playtime").alias("at"))
        .groupBy("contentid", "at")
        .agg(count("*").alias("n"), F.min("station").alias("station"))
    )
    daily_adoptions = adoptions.groupBy("contentid", to_date("at").alias("day")).agg(
        F.sum("n").alias("n_day"), F.min(struct("at", "station")).alias("first")
    )
    song_window = Window.partitionBy("contentid")
    n_before = col("n_before")
    n_stations = col("n_stations")
    median_days = daily_adoptions.withColumns(
        {
            "first": F.min("first").over(song_window),
            "n_stations": F.sum("n_day").over(song_window),
            "n_before": F.sum("n_day").over(song_window.orderBy("day")) - col("n_day"),
        }
    ).filter(
        (2 * n_before < n_stations) & (2 * (n_before + col("n_day")) >= n_stations)
    )

    is_median_day = to_date("at") == col("day")
    is_first_week = col("at") < col("first.at") + span(days=7)
    day_window = Window.partitionBy("contentid", to_date("at")).orderBy("at")
    median_reached = is_median_day & (
        2 * (n_before + F.sum("n").over(day_window)) >= n_stations
    )
    return (
        lookup(adoptions, median_days, "contentid")
        .filter(is_median_day | is_first_week)
        .withColumn("half_at", when(median_reached, col("at")))
        .groupBy(
            "contentid",
            col("first.station").alias("first_station"),
            col("first.at").alias("first_playtime"),
            "n_stations",
        )
        .agg(
            F.sum(when(is_first_week, col("n"))).alias("n_stations_7d"),
            F.min("half_at").alias("half_playtime"),
        )
    )
