"""Command-line interface. Each subcommand is a function whose parameters define its CLI arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from airledger.functions.fields import DEFAULT_YEAR, Year
from airledger.operators.records import import_plays_json
from airledger.operators.stations import DEFAULT_SITE, Site
from airledger.plans import log_upkeep
from airledger.plans.archive import run_archive
from airledger.plans.consolidation import run_consolidate
from airledger.plans.database_load import read_database, run_database_load
from airledger.plans.end_to_end import run_scrape_and_load
from airledger.plans.load import InvalidRecords, remove_duplicate_plays, run_load
from airledger.plans.publish import publish_play_history
from airledger.plans.recovery import run_recover
from airledger.plans.scrape import ingest_page_files, run_scrape
from airledger.queries import (
    airplay,
    catalog,
    learning,
    loading,
    log,
    monitoring,
    relations,
    scraping,
    upkeep,
)
from airledger.session import build_session
from airledger.sources.database import Database
from airledger.sources.dataset import open_table, read_tables
from airledger.sources.play_log import copy_play_log, scan_play_log
from airledger.sources.staging import DatabaseStaging
from airledger.sources.warehouse import Warehouse
from airledger.streaming import jobs, views

logger = logging.getLogger("airledger")

# Maps each streaming view name to its class and required warehouse tables.
_VIEWS = {
    "new_airings": (views.NewAirings, ()),
    "hourly_airplay": (views.HourlyAirplay, ()),
    "now_playing": (views.NowPlaying, ()),
    "scan_sessions": (views.ScanSessions, ()),
    "artist_chart": (views.ArtistChart, ("song", "artist")),
    "playlist_adds": (views.PlaylistAdds, ("play", "song")),
}


def get_report_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the batch query functions, keyed by name."""
    return {
        name: function
        for module in (
            airplay,
            catalog,
            learning,
            loading,
            log,
            monitoring,
            relations,
            scraping,
            upkeep,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def gather(
    spark: SparkSession, files: str, pages: str, *, site: Site = DEFAULT_SITE
) -> None:
    """Ingest a directory of <station>/<page_id>.html files into a pages table."""
    ingest_page_files(spark, files, pages, site)


def scrape(
    spark: SparkSession,
    stations: str,
    pages: str,
    log: str,
    *,
    counts: str = "",
    site: Site = DEFAULT_SITE,
) -> None:
    """Extract tracks from the listed stations' pages and append them to the log."""
    run_scrape(spark, stations, pages, log, report_path=counts, site=site)


def load(
    spark: SparkSession,
    log: str,
    warehouse: str,
    *,
    year: Year = DEFAULT_YEAR,
    strict: bool = False,
    staging: Sequence[str] = (),
) -> None:
    """Load the full log into the warehouse."""
    db_staging = (
        DatabaseStaging(Database(spark, staging[0]), staging[1]) if staging else None
    )
    run_load(spark, log, warehouse, year=year, strict=strict, staging=db_staging)


def load_database(
    spark: SparkSession,
    log: str,
    url: str,
    quarantine: str,
    *,
    year: Year = DEFAULT_YEAR,
    strict: bool = False,
) -> None:
    """Load the full log into the artist, song and play tables of the database at a JDBC URL."""
    run_database_load(
        spark, log, Database(spark, url), quarantine, year=year, strict=strict
    )


def scrape_and_load(
    spark: SparkSession,
    stations: str,
    pages: str,
    log: str,
    warehouse: str,
    *,
    counts: str = "",
    account: str = "",
    site: Site = DEFAULT_SITE,
    year: Year = DEFAULT_YEAR,
) -> None:
    """Run scrape and then load."""
    paths = stations, pages, log, warehouse
    run_scrape_and_load(
        spark, *paths, report_path=counts, account_path=account, site=site, year=year
    )


def recover(spark: SparkSession, log: str, warehouse: str) -> None:
    """Load rejected plays whose content ID or date can be inferred."""
    run_recover(spark, log, warehouse)


def archive_log(
    spark: SparkSession,
    log: str,
    warehouse: str,
    archive: str,
    *,
    year: Year = DEFAULT_YEAR,
) -> None:
    """Move log records that are fully loaded into the warehouse to an archive."""
    run_archive(spark, log, warehouse, archive, year=year)


def consolidate(spark: SparkSession, warehouse: str, target: str) -> None:
    """Publish a copy of the warehouse with duplicate artists and re-released songs merged."""
    run_consolidate(spark, warehouse, target)


def list_log(spark: SparkSession, log: str, listing: str) -> None:
    """Write the number, date, time and title of every record, in log order."""
    log_upkeep.run_list(spark, log, listing)


def validate_log(
    spark: SparkSession,
    log: str,
    quarantine: str,
    *,
    year: Year = DEFAULT_YEAR,
    strict: bool = False,
) -> None:
    """Find the records that a load would reject."""
    log_upkeep.run_validate(spark, log, quarantine, year=year, strict=strict)


def compact_log(spark: SparkSession, log: str, table: str, quarantine: str) -> None:
    """Write deduplicated log records to a table partitioned by scan date."""
    log_upkeep.run_compact(spark, log, table, quarantine)


def export_log(spark: SparkSession, log: str, folder: str) -> None:
    """Export the log as JSON Lines, skipping corrupt records."""
    log_upkeep.write_json_lines(
        import_plays_json(scan_play_log(spark, log)).filter("NOT corrupt"), folder
    )


def import_log(spark: SparkSession, source: str, log: str) -> None:
    """Initialize a log from a Parquet table with seq and payload columns."""
    copy_play_log(spark, source, log)


def import_warehouse(spark: SparkSession, source: str, warehouse: str) -> None:
    """Initialize a warehouse from the artist, song and play tables at a dataset path or JDBC URL."""
    if source.startswith("jdbc:"):
        artist_df, song_df, play_df = read_database(Database(spark, source))
    else:
        artist_df, song_df, play_df = read_tables(
            spark, source, "artist", "song", "play"
        )
    Warehouse(spark, warehouse).copy_in(artist=artist_df, song=song_df, play=play_df)


def dedup(spark: SparkSession, warehouse: str) -> None:
    """Remove duplicate rows left in the play table by repeated loads."""
    remove_duplicate_plays(Warehouse(spark, warehouse).play)


def compact_warehouse(spark: SparkSession, warehouse: str) -> None:
    """Compact the small files that incremental loads add to the artist, song and play tables."""
    tables = Warehouse(spark, warehouse)
    for table in (tables.artist, tables.song, tables.play):
        table.compact()


def publish_history(spark: SparkSession, warehouse: str, table: str) -> None:
    """Publish every airing with its title and artist, partitioned by play date."""
    publish_play_history(
        *read_tables(spark, warehouse, "play", "song", "artist"), table
    )


def report(spark: SparkSession, query: str, data_dir: str, output: str) -> None:
    """Run a query on a warehouse or dataset and write the result to a new Parquet directory."""
    get_report_queries()[query](spark, data_dir).write.parquet(output)


def stream_scrape(
    spark: SparkSession,
    stations: str,
    landing: str,
    log: str,
    progress: str,
    *,
    counts: str = "",
    site: Site = DEFAULT_SITE,
    every: str = "",
) -> None:
    """Stream tracks into the log as pages arrive in the landing directory."""
    paths = stations, landing, log, progress
    jobs.stream_ingest(
        spark, *paths, report_path=counts, site=site, every=every
    ).awaitTermination()


def stream_load(
    spark: SparkSession,
    log: str,
    warehouse: str,
    progress: str,
    *,
    year: Year = DEFAULT_YEAR,
    every: str = "",
) -> None:
    """Stream new log records into the warehouse."""
    jobs.stream_refresh(
        spark, log, warehouse, progress, year=year, every=every
    ).awaitTermination()


def stream_view(
    spark: SparkSession,
    view: str,
    log: str,
    warehouse: str,
    output: str,
    *,
    year: Year = DEFAULT_YEAR,
    every: str = "",
) -> None:
    """Maintain a streaming view of the log."""
    view_cls, table_names = _VIEWS[view]
    streaming_view = view_cls(
        spark, output, *[open_table(spark, warehouse, name) for name in table_names]
    )
    streaming_view.follow(log, year=year, every=every).awaitTermination()


COMMANDS = (
    gather,
    scrape,
    load,
    load_database,
    scrape_and_load,
    recover,
    archive_log,
    consolidate,
    list_log,
    validate_log,
    compact_log,
    export_log,
    import_log,
    import_warehouse,
    dedup,
    compact_warehouse,
    publish_history,
    report,
    stream_scrape,
    stream_load,
    stream_view,
)


def _site(address: str) -> Site:
    prefix, placeholder, suffix = address.partition("{station}")
    if not placeholder:
        raise argparse.ArgumentTypeError("the address must contain {station}")
    return Site(prefix, suffix)


def _year(text: str) -> Year:
    return None if text == "auto" else int(text)


def build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "query": {
            "choices": sorted(get_report_queries()),
            "metavar": "query",
            "help": "one of: %(choices)s",
        },
        "view": {"choices": sorted(_VIEWS)},
        "site": {
            "type": _site,
            "help": "a station's page address, with {station} for its id",
        },
        "year": {
            "type": _year,
            "help": "the play dates' year (%(default)s), or 'auto' to go by each scan",
        },
        "strict": {
            "action": "store_true",
            "help": "fail on any bad record before writing",
        },
        "staging": {
            "nargs": 2,
            "metavar": ("JDBC_URL", "TABLE"),
            "help": "stage in a database table",
        },
        "counts": {
            "help": "the table to which each page's track count is added (<log>_counts)"
        },
        "account": {"help": "a table to which the fate of each page's tracks is added"},
        "every": {
            "help": "keep running at this interval, such as '5 minutes', instead of catching up once"
        },
    }
    parser = argparse.ArgumentParser(
        prog="airledger", description="Radio airplay on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in COMMANDS:
        name = function.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(command=function)
        for param in list(inspect.signature(function).parameters.values())[1:]:
            if param.kind is param.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{param.name}", default=param.default, **arg_specs[param.name]
                )
            else:
                subparser.add_argument(param.name, **arg_specs.get(param.name, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    command = arguments.pop("command")
    try:
        command(build_session(), **arguments)
    except InvalidRecords as error:
        logger.error("%s", error)
        return 1
    return 0
