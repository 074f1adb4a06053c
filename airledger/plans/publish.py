"""Jobs that publish tables derived from the warehouse. Each run overwrites the previous output."""

from pyspark.sql import DataFrame

from airledger import schemas
from airledger.analytics.airings import play_history
from airledger.analytics.sketches import DAILY_REACH_SCHEMA, build_daily_reach_sketches
from airledger.sources.table import Table


def publish_play_history(
    play: DataFrame, song: DataFrame, artist: DataFrame, path: str
) -> Table:
    """Write every airing with its title and artist, partitioned by play date."""
    history_table = Table(
        play.sparkSession, path, schemas.PLAY_HISTORY, partition_by="play_date"
    )
    history_table.replace(play_history(play, song, artist))
    return history_table


def publish_daily_reach(play: DataFrame, path: str) -> Table:
    """Write one row of sketches per day, for estimating reach over any date range."""
    reach_table = Table(play.sparkSession, path, DAILY_REACH_SCHEMA)
    reach_table.replace(build_daily_reach_sketches(play))
    return reach_table
