"""Materialized views that are updated incrementally from the play log.

A duplicate of an airing can arrive arbitrarily late, so exact results need state for the full history.
That state lives in tables partitioned by date or song rather than in a state store, which would have to
keep all of it loaded. Each micro-batch is aggregated first and then reads only the affected partitions.
"""

from abc import ABC, abstractmethod
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    desc,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from airledger.analytics.airings import get_artist_names, get_song_artist_links
from airledger.functions.clock import hour_start, span
from airledger.functions.fields import DEFAULT_YEAR, Year
from airledger.operators.dimensions import referenced_songs
from airledger.operators.joins import (
    find_hot_keys,
    lookup,
    anti_join_stored,
    salted_lookup,
)
from airledger.operators.ordering import top_per_group
from airledger.operators.records import validate_log_records, valid_records
from airledger.runtime import (
    materialize,
    write_with_metrics,
    partition_values,
    repartition_small_scan,
)
from airledger.schemas import AIRING_KEY, SCAN_KEY
from airledger.sources.folder import Folder
from airledger.sources.keyed_table import KeyedTable
from airledger.sources.play_log import log_table
from airledger.sources.table import MicroBatch, Table
from airledger.streaming.runner import start_stream

_AIRING_SCHEMA = "station STRING, contentid BIGINT, playtime TIMESTAMP_NTZ"
_TRACK_SCHEMA = "tracktitle STRING, trackartist STRING"


class LiveView(ABC):
    """Base class for streaming views of the log. Output, state and checkpoints are stored under ``path``."""

    output: Table | KeyedTable

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, str(path)
        self._progress = Folder(spark, path) / "progress"

    def follow(
        self, log_path: str, *, year: Year = DEFAULT_YEAR, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume streaming the log's valid records into this view."""

        def process_batch(log_df: DataFrame, micro_batch: MicroBatch) -> None:
            self.apply(
                valid_records(
                    validate_log_records(repartition_small_scan(log_df, "seq"), year)
                ),
                micro_batch,
            )

        log_stream = log_table(self.spark, log_path).read_stream(self._progress)
        return start_stream(log_stream, process_batch, self._progress.path, every=every)

    def read(self) -> DataFrame:
        """Return the current contents of the view."""
        return self.output.read()

    @abstractmethod
    def apply(self, batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        """Apply one micro-batch of typed records idempotently."""

    def _by_date(self, name: str, schema: str, date_column: str) -> Table:
        schema = f"{schema}, {date_column} DATE"
        return Table(
            self.spark, f"{self.path}/{name}", schema, partition_by=date_column
        )


def _checkpoint_with_dates(
    df: DataFrame, time_column: str, date_column: str
) -> tuple[DataFrame, list[str]]:
    """Add the date of ``time_column`` and return the checkpointed DataFrame with its distinct dates."""
    dated_df = df.withColumn(date_column, to_date(time_column))
    dated_df, metrics = write_with_metrics(
        materialize, dated_df, dates=partition_values(date_column)
    )
    return dated_df, metrics["dates"].split()


class NewAirings(LiveView):
    """Deduplicated airings, each appended by the first micro-batch that contains it."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.output = self._by_date("airings", _AIRING_SCHEMA, "play_date")

    def read(self) -> DataFrame:
        return self.output.read().drop("play_date")

    def apply(self, batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        batch_airings, dates = _checkpoint_with_dates(
            batch_df.select(*AIRING_KEY).distinct(), "playtime", "play_date"
        )
        self.output.append(
            anti_join_stored(
                batch_airings, self.output.read_partitions(dates), AIRING_KEY
            ),
            micro_batch,
        )


class HourlyAirplay(LiveView):
    """Exact record, airing and song counts per station and clock hour."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._tally = self._by_date(
            "tally", f"{_AIRING_SCHEMA}, n_records BIGINT", "play_date"
        )
        count_fields = "n_records BIGINT, n_airings BIGINT, n_songs BIGINT"
        schema = (
            f"station STRING, hour_start TIMESTAMP_NTZ, {count_fields}, play_date DATE"
        )
        keys = ["play_date", "station", "hour_start"]
        self.output = KeyedTable(
            spark, f"{path}/hours", schema, keys, partition_by="play_date"
        )

    def read(self) -> DataFrame:
        return self.output.read().drop("play_date")

    def apply(self, batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        airing_counts = batch_df.groupBy(*AIRING_KEY).agg(count("*").alias("n_records"))
        batch_counts, dates = _checkpoint_with_dates(
            airing_counts, "playtime", "play_date"
        )
        self._tally.append(batch_counts, micro_batch)
        hour = hour_start("playtime").alias("hour_start")
        stored_counts = self._tally.read_partitions(dates).select("*", hour)
        hourly_counts = (
            lookup(
                stored_counts,
                batch_counts.select("play_date", "station", hour).distinct(),
                self.output.keys,
                "semi",
            )
            .groupBy(*self.output.keys, "contentid")
            .agg(
                F.sum("n_records").alias("n_records"),
                count_distinct("playtime").alias("n"),
            )
            .groupBy(*self.output.keys)
            .agg(
                F.sum("n_records").alias("n_records"),
                F.sum("n").alias("n_airings"),
                count("*").alias("n_songs"),
            )
        )
        self.output.upsert(hourly_counts, micro_batch)


class NowPlaying(LiveView):
    """The most recent track in each station's latest scan. The state is one row per station."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        time_fields = "scantime TIMESTAMP_NTZ, playtime TIMESTAMP_NTZ"
        schema = f"station STRING, seq BIGINT, {time_fields}, contentid BIGINT, {_TRACK_SCHEMA}"
        self.output = KeyedTable(spark, f"{path}/stations", schema, ["station"])

    def follow(
        self, log_path: str, *, year: Year = DEFAULT_YEAR, every: str | None = None
    ) -> StreamingQuery:
        records = valid_records(
            validate_log_records(
                log_table(self.spark, log_path).read_stream(self._progress), year
            )
        )
        # Pages list the most recent track first, so break ties within a scan by the lowest seq.
        recency = struct("scantime", bitwise_not("seq"))
        latest = max_by(struct(*self.output.columns), recency).alias("latest")
        updates = records.groupBy("station").agg(latest).select("latest.*")
        return start_stream(
            updates, self.apply, self._progress.path, every=every, output_mode="update"
        )

    def apply(self, batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        # State is committed only if the batch is computed, so materialize it even if it was already written.
        self.output.upsert(materialize(batch_df), micro_batch)


class ScanSessions(LiveView):
    """Scan sessions per station, where a gap of more than an hour starts a new session.

    Sessions are partitioned by end date, so those that closed before a micro-batch's first scan are
    pruned from the read.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._scans = self._by_date(
            "scans", "station STRING, scantime TIMESTAMP_NTZ", "scan_date"
        )
        time_fields = "session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ"
        schema = f"station STRING, {time_fields}, n_scans BIGINT, n_records BIGINT, end_date DATE"
        keys = ["end_date", "station", "session_start"]
        self.output = KeyedTable(
            spark, f"{path}/sessions", schema, keys, partition_by="end_date"
        )

    def read(self) -> DataFrame:
        return self.output.read().drop("end_date")

    def apply(self, batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        batch_scans, dates = _checkpoint_with_dates(
            batch_df.groupBy(*SCAN_KEY).count(), "scantime", "scan_date"
        )
        new_scans = materialize(
            anti_join_stored(batch_scans, self._scans.read_partitions(dates), SCAN_KEY)
        )

        # Scans in the same clock hour always share a session, so pre-aggregate by station and hour.
        new_intervals = (
            batch_scans.select(
                *SCAN_KEY, lit(0).alias("n_scans"), col("count").alias("n_records")
            )
            .union(new_scans.select(*SCAN_KEY, lit(1), lit(0)))
            .groupBy("station", hour_start("scantime"))
            .agg(
                F.min("scantime").alias("session_start"),
                F.max("scantime").alias("session_end"),
                F.sum("n_scans").alias("n_scans"),
                F.sum("n_records").alias("n_records"),
            )
            .withColumn("end_date", to_date("session_end"))
            .select(*self.output.columns, lit(True).alias("is_new"))
        )
        cutoff_date = str(
            date.fromisoformat(min(dates, default=str(date.max))) - timedelta(days=1)
        )
        recent_sessions = self.output.read_partitions(
            day for day in self.output.partitions() if day >= cutoff_date
        )
        stored_sessions = recent_sessions.join(
            batch_scans.select("station").distinct(), "station", "semi"
        )
        intervals = materialize(
            self._touched(
                new_intervals.union(stored_sessions.withColumn("is_new", lit(False)))
            )
        )
        sessions = intervals.groupBy(
            "station", col("joined_start").alias("session_start")
        ).agg(
            F.max("session_end").alias("session_end"),
            F.sum("n_scans").alias("n_scans"),
            F.sum("n_records").alias("n_records"),
            F.max("end_date").alias("end_date"),
        )
        # Write sessions first: after a failure between the writes, the retry must see the same scans as new.
        self.output.upsert(
            sessions, micro_batch, retired=intervals.filter(~col("is_new"))
        )
        self._scans.append(new_scans, micro_batch)

    @staticmethod
    def _touched(intervals: DataFrame) -> DataFrame:
        """Add each interval's merged session start as ``joined_start``; keep sessions with a new interval."""
        station_window = Window.partitionBy("station").orderBy(
            "session_start", "is_new"
        )
        max_previous_end = F.max("session_end").over(
            station_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_session = max_previous_end.isNull() | (
            col("session_start") > max_previous_end + span(hours=1)
        )
        return (
            intervals.withColumn("opening", when(starts_session, col("session_start")))
            .withColumn("joined_start", F.max("opening").over(station_window))
            .withColumn(
                "touched",
                F.max("is_new").over(Window.partitionBy("station", "joined_start")),
            )
            .filter("touched")
        )


class ArtistChart(LiveView):
    """Top artists by airing count for each play date, attributed through the song table.

    Each micro-batch recomputes the dates it affects, so late-arriving songs get all their airings counted.
    """

    def __init__(
        self, spark: SparkSession, path: str, song: Table, artist: Table, size: int = 20
    ):
        super().__init__(spark, path)
        self._song = song
        self._artist = artist
        self._size = size
        self._airings = self._by_date("airings", _AIRING_SCHEMA, "play_date")
        entry_fields = (
            "artistid BIGINT, artist_name STRING, n_airings BIGINT, n_stations BIGINT"
        )
        schema = f"play_date DATE, chart_rank INT, {entry_fields}"
        keys = ["play_date", "chart_rank"]
        self.output = KeyedTable(
            spark, f"{path}/chart", schema, keys, partition_by="play_date"
        )

    def apply(self, batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        batch_airings, dates = _checkpoint_with_dates(
            batch_df.select(*AIRING_KEY).distinct(), "playtime", "play_date"
        )
        self._airings.append(
            anti_join_stored(
                batch_airings, self._airings.read_partitions(dates), AIRING_KEY
            ),
            micro_batch,
        )
        airings = self._airings.read_partitions(dates)
        artists = self._artist.read()
        song_artist_links = get_song_artist_links(
            referenced_songs(self._song.read(), airings), artists
        )
        totals = (
            salted_lookup(
                airings,
                song_artist_links,
                ["contentid"],
                find_hot_keys(airings, ["contentid"]),
            )
            .groupBy("play_date", "artistid")
            .agg(
                count("*").alias("n_airings"),
                count_distinct("station").alias("n_stations"),
            )
        )
        order_by = [desc("n_airings"), "artistid"]
        chart = top_per_group(totals, ["play_date"], order_by, self._size, "chart_rank")
        # Counts only increase, so a date's existing ranks are overwritten and never need to be deleted.
        self.output.upsert(
            chart.join(get_artist_names(artists), "artistid"), micro_batch
        )


class PlaylistAdds(LiveView):
    """Emit one alert when a station airs a song that is not in its stored history.

    The first micro-batch bootstraps the view's state from ``play`` and ``song``, hashed by song into
    ``n_buckets`` partitions. Neither table is read again, and each batch reads only its songs' buckets.
    """

    _PAIR = ("station", "contentid")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        play: Table,
        song: Table,
        n_buckets: int = 32,
    ):
        super().__init__(spark, path)
        self._play, self._song = play, song
        self._bucket = pmod(F.hash("contentid"), lit(n_buckets)).alias("bucket")
        pair_fields = "station STRING, contentid BIGINT"
        self._pairs, self._songs = (
            Table(
                spark,
                f"{path}/{name}_in_{n_buckets}",
                f"{fields}, bucket INT",
                partition_by="bucket",
            )
            for name, fields in {
                "pairs": pair_fields,
                "songs": "contentid BIGINT",
            }.items()
        )
        record_fields = f"seq BIGINT, playtime TIMESTAMP_NTZ, {_TRACK_SCHEMA}"
        self.output = Table(
            spark, f"{path}/alerts", f"{pair_fields}, {record_fields}, new_song BOOLEAN"
        )

    def _start_memory(self) -> None:
        if not self._songs.summary().version:
            self._songs.append(
                self._song.read().select("contentid", self._bucket).distinct()
            )
        if not self._pairs.summary().version:
            known_pairs = (
                self._play.read()
                .select(*self._PAIR)
                .union(self.output.read().select(*self._PAIR))
            )
            self._pairs.append(known_pairs.distinct().select("*", self._bucket))

    def apply(self, batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        first_record = min_by(
            struct("seq", "playtime", "tracktitle", "trackartist"), "seq"
        )
        first_per_pair = batch_df.groupBy(*self._PAIR).agg(first_record.alias("first"))
        pairs = first_per_pair.select(*self._PAIR, "first.*", self._bucket)
        pairs, metrics = write_with_metrics(
            materialize, pairs, buckets=partition_values("bucket")
        )
        self._start_memory()
        buckets = metrics["buckets"].split()
        new_pairs = materialize(
            anti_join_stored(pairs, self._pairs.read_partitions(buckets), self._PAIR)
        )
        known_songs = self._songs.read_partitions(buckets).select(
            "contentid", lit(False).alias("new_song")
        )
        # Write alerts first: after a failure between the writes, the retry must see the same pairs as new.
        self.output.append(
            lookup(new_pairs, known_songs, "contentid", "left").fillna(
                {"new_song": True}
            ),
            micro_batch,
        )
        self._pairs.append(new_pairs, micro_batch)
