"""Feature engineering shared across models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, to_date, unix_date

from airledger.analytics.airings import get_distinct_airings, get_timed_plays
from airledger.operators.joins import lookup

TEST_DAYS = 7


def normalize_profiles(profiles: DataFrame, raw_weight: Column) -> DataFrame:
    """L2-normalize ``raw_weight`` per station, adding the result as ``weight`` and the norm as ``length``."""
    raw_weight = raw_weight.cast("double")
    norms = profiles.groupBy("station").agg(
        sqrt(F.sum(raw_weight * raw_weight)).alias("length")
    )
    return lookup(profiles, norms, "station").withColumn(
        "weight", raw_weight / col("length")
    )


def airings_with_age(play: DataFrame) -> DataFrame:
    """Return airings with their ``age`` in days before the latest one; ages below ``TEST_DAYS`` form the test set."""
    day = unix_date(to_date("playtime"))
    last_day = get_timed_plays(play).agg(F.max(day)).first()[0] or 0
    return get_distinct_airings(play).select(
        "station", "contentid", (last_day - day).alias("age")
    )
