"""Predict station formats with a nearest-centroid (Rocchio) classifier.

The model is a table with one weight per format and song, so it may be as large as the catalogue.
Each centroid is an unnormalized sum, so a station's contribution can be subtracted from it. This
gives exact leave-one-out predictions from a single fit.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from airledger.analytics.airings import count_airings
from airledger.models.features import normalize_profiles
from airledger.operators.joins import find_hot_keys, lookup, salted_lookup
from airledger.runtime import materialize

MODEL_SCHEMA = "format STRING, contentid BIGINT, total DOUBLE, squared_length DOUBLE, n_stations BIGINT"

# Round similarities before comparing them, since further digits depend on floating-point summation order.
_ROUNDING_DIGITS = 9


class FittedFormats(NamedTuple):
    model: DataFrame
    predictions: DataFrame


def _build_profiles(play: DataFrame) -> DataFrame:
    # Square-root scaling keeps hit songs, which air on every format, from dominating the profile.
    profiles = normalize_profiles(
        count_airings(play, "station", "contentid"), sqrt("n_airings")
    )
    return materialize(profiles.select("station", "contentid", "weight"))


def fit_formats(play: DataFrame, station_formats: DataFrame) -> FittedFormats:
    """Fit the model and compute a leave-one-out format prediction for every station."""
    profiles = _build_profiles(play)
    labels = station_formats.groupBy("station").agg(
        F.min("station_format").alias("label")
    )
    stations = materialize(
        profiles.select("station").distinct().join(labels, "station", "left")
    )
    labelled_stations = stations.filter(col("label").isNotNull()).withColumnRenamed(
        "label", "format"
    )

    centroids = (
        lookup(profiles, labelled_stations, "station")
        .groupBy("format", "contentid")
        .agg(F.sum("weight").alias("total"))
    )
    squared_norms = centroids.groupBy("format").agg(
        F.sum(col("total") ** 2).alias("squared_length")
    )
    class_sizes = labelled_stations.groupBy("format").agg(
        count("*").alias("n_stations")
    )
    model = materialize(
        lookup(centroids, squared_norms.join(class_sizes, "format"), "format")
    )
    return FittedFormats(model, _predict(model, profiles, stations))


def predict_formats(model: DataFrame, play: DataFrame) -> DataFrame:
    """Predict formats for unseen stations using a saved model."""
    profiles = _build_profiles(play)
    stations = profiles.select(
        "station", lit(None).cast("string").alias("label")
    ).distinct()
    return _predict(model, profiles, stations).drop("label")


def _predict(model: DataFrame, profiles: DataFrame, stations: DataFrame) -> DataFrame:
    """Predict formats for ``stations``, excluding each from the centroid of its ``label``, if it has one."""
    dot_products = (
        salted_lookup(
            profiles, model, ["contentid"], find_hot_keys(profiles, ["contentid"])
        )
        .groupBy("station", "format", "squared_length", "n_stations")
        .agg(F.sum(col("weight") * col("total")).alias("dot"))
    )
    is_member = col("format").eqNullSafe(col("label")).cast("int")
    dot = col("dot")
    cosine = try_divide(
        dot - is_member, sqrt(col("squared_length") - is_member * (2 * dot - 1))
    )
    similarity = col("similarity")
    best_matches = (
        lookup(dot_products, stations, "station")
        .filter(col("n_stations") > is_member)
        .withColumn("similarity", F.round(cosine, _ROUNDING_DIGITS))
        .filter(similarity > 0)
        .groupBy("station")
        .agg(
            F.min(struct(-similarity, "format"))["format"].alias("predicted"),
            (F.max(similarity**2) / F.sum(similarity**2)).alias("confidence"),
        )
    )
    fallback = _fallback_format(model)
    return stations.join(best_matches, "station", "left").select(
        "station",
        "label",
        coalesce("predicted", fallback).alias("predicted"),
        coalesce(
            F.round("confidence", _ROUNDING_DIGITS), when(fallback.isNotNull(), 0.0)
        ).alias("confidence"),
    )


def _fallback_format(model: DataFrame) -> Column:
    """Return the leave-one-out majority class, for stations sharing no songs with any other labelled station."""
    class_sizes = model.select("format", "n_stations").distinct()
    candidates = [lit(None).cast("struct<rank: bigint, format: string>")]
    for name, n_stations in class_sizes.orderBy(desc("n_stations"), "format").take(2):
        n_others = n_stations - col("label").eqNullSafe(name).cast("bigint")
        candidates.append(
            when(
                n_others > 0,
                struct((-n_others).alias("rank"), lit(name).alias("format")),
            )
        )
    return array_min(array(*candidates))["format"]


def format_metrics(predictions: DataFrame) -> dict[str, float | None]:
    """Compute held-out accuracy and the majority-class baseline."""
    label_counts = (
        predictions.filter(col("label").isNotNull())
        .groupBy("label")
        .agg(
            count("*").alias("n"),
            count_if(col("predicted") == col("label")).alias("right"),
        )
    )
    accuracy = F.sum("right") / F.sum("n")
    baseline = F.max("n") / F.sum("n")
    metrics = accuracy.alias("held_out_accuracy"), baseline.alias(
        "commonest_label_share"
    )
    return label_counts.agg(*metrics).first().asDict()
