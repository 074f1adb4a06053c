"""Forecast each song's weekly airings with a linear regression trained on all earlier weeks.

Weekly airing counts depend on scraper coverage. Weeks are therefore normalized to a common
volume first, so that the model learns trends in song popularity rather than variation in coverage.
"""

from statistics import mean, median

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    posexplode,
    size,
    struct,
    try_element_at,
    zeroifnull,
    zip_with,
)

from airledger.models.features import TEST_DAYS, airings_with_age
from airledger.runtime import materialize

_WEEKS_PER_MONTH = 4
_NAIVE_COEFFICIENTS = [1.0, 0.0, 0.0]


def forecast_song_airplay(play: DataFrame) -> DataFrame:
    """Forecast the latest week from all earlier weeks, and return the forecasts alongside the actuals."""
    # Weeks are numbered backwards from the held-out week 0. Their cardinality is bounded by the date range.
    week = floor(col("age") / TEST_DAYS).cast("int").alias("week")
    weekly_counts = materialize(
        airings_with_age(play)
        .groupBy("contentid", week)
        .count()
        .groupBy("contentid")
        .agg(
            F.max("week").alias("oldest"),
            map_from_entries(collect_list(struct("week", "count"))).alias("n"),
        )
        .filter(col("oldest") > 0)
    )
    totals = (
        weekly_counts.select(explode("n").alias("week", "n"))
        .filter("week > 0")
        .groupBy("week")
        .sum("n")
    )
    volumes = dict(sorted(totals.collect())) or {1: 1}
    recent_volumes = list(volumes.values())[:_WEEKS_PER_MONTH]
    expected_volume = mean([recent_volumes[0], median(recent_volumes)])

    def get_airings(weeks_ago: Column | int) -> Column:
        return zeroifnull(try_element_at("n", lit(weeks_ago)))

    weeks = lit(list(volumes))
    coverage = lit([volume / expected_volume for volume in volumes.values()])
    songs = weekly_counts.withColumn(
        "scaled", zip_with(weeks, coverage, lambda w, ratio: get_airings(w) / ratio)
    )

    # Build one training example per observed week for each song that aired before that week.
    week_index = col("at")
    lags = _lag_features(week_index + 1)
    training_data = (
        songs.select("*", posexplode(weeks).alias("at", "week"))
        .filter("week < oldest")
        .select(
            array_to_vector(array(*lags)).alias("features"),
            col("scaled")[week_index].alias("label"),
            # Inverse-variance weighting: a count's variance grows with its magnitude and its scaling factor.
            (
                least(coverage[week_index], coverage[week_index + 1]) / (1 + lags[-1])
            ).alias("weight"),
        )
    )
    coefficients = _fit(training_data) if len(volumes) > 1 else _NAIVE_COEFFICIENTS
    forecast = sum(
        lag * weight
        for lag, weight in zip(_lag_features(lit(0)), coefficients, strict=True)
    )
    return songs.select(
        "contentid",
        get_airings(1).alias("previous_airings"),
        get_airings(0).alias("actual_airings"),
        F.round(greatest(forecast, lit(0.0)), 6).alias("forecast"),
    )


def _lag_features(start_index: Column) -> list[Column]:
    """Return two weekly lags and a monthly moving average, from ``start_index`` in ``scaled`` (newest first)."""
    month = F.slice("scaled", start_index + 1, _WEEKS_PER_MONTH)
    total = aggregate(month, lit(0.0), lambda acc, x: acc + x)
    return [month[0], coalesce(get(month, 1), month[0]), total / size(month)]


def _fit(training_data: DataFrame) -> list[float]:
    regression = LinearRegression(
        weightCol="weight",
        fitIntercept=False,
        standardization=False,
        regParam=1e-3,
        solver="normal",
    )
    return regression.fit(training_data).coefficients.toArray().tolist()


def forecast_metrics(forecasts: DataFrame) -> dict[str, float | None]:
    """Compute the mean absolute error of the model and of the zero and previous-week baselines."""
    predictions = {
        "model": col("forecast"),
        "zero": lit(0),
        "previous_week": col("previous_airings"),
    }
    errors = [
        avg(F.abs(prediction - col("actual_airings"))).alias(f"{name}_error")
        for name, prediction in predictions.items()
    ]
    return forecasts.agg(*errors).first().asDict()
