"""Join the station list to the saved pages."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit

from airledger.operators.joins import find_hot_keys, salted_lookup


class Site(NamedTuple):
    """URL template for station pages: the prefix and suffix around the station id."""

    prefix: str = "https://"
    suffix: str = ".radio.example/recent/"

    def url(self, station: Column | str) -> Column:
        return concat(lit(self.prefix), station, lit(self.suffix))


DEFAULT_SITE = Site()


def station_urls(stations: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Add the page ``url`` for each line of the station list, using the line verbatim."""
    return stations.withColumn("url", site.url("station"))


def join_station_pages(
    stations: DataFrame,
    pages: DataFrame,
    site: Site = DEFAULT_SITE,
    parse: Callable[[DataFrame], DataFrame] = lambda pages: pages,
) -> DataFrame:
    """Keep the pages of listed stations and add ``station``. Duplicate stations do not duplicate rows.

    ``parse`` runs before the join, in the tasks that read the pages, so no HTML is shuffled. The
    join is salted to spread stations with many pages across tasks.
    """
    urls = station_urls(stations.select("station").distinct(), site)
    return salted_lookup(
        parse(pages), urls, ["url"], find_hot_keys(pages, ["url"]), salt_by=["page_id"]
    )
