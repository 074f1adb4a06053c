"""Jobs that train a model and publish its evaluation metrics alongside simple baselines."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from airledger.models import forecast, formats, recommendation
from airledger.runtime import materialize, create_small_df
from airledger.sources.table import Table

logger = logging.getLogger(__name__)

_METRICS_SCHEMA = "metric STRING, value DOUBLE"


def metrics_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(spark, f"{output_dir}/metrics", _METRICS_SCHEMA)


def format_model_table(spark: SparkSession, model_dir: str) -> Table:
    return Table(spark, f"{model_dir}/model", formats.MODEL_SCHEMA)


def _report_metrics(
    spark: SparkSession, output_dir: str, metrics: Mapping[str, float | None]
) -> None:
    metrics_table(spark, output_dir).replace(
        create_small_df(spark, metrics.items(), _METRICS_SCHEMA).coalesce(1)
    )
    logger.info("metrics in %s: %s", output_dir, dict(metrics))


def train_format_model(
    play: DataFrame, station_formats: DataFrame, model_dir: str
) -> DataFrame:
    """Train a format model, save it with its holdout accuracy, and return the holdout predictions."""
    fitted = formats.fit_formats(play, station_formats)
    format_model_table(play.sparkSession, model_dir).replace(fitted.model)
    predictions = materialize(fitted.predictions)
    _report_metrics(play.sparkSession, model_dir, formats.format_metrics(predictions))
    return predictions


def label_new_stations(play: DataFrame, model_dir: str) -> DataFrame:
    """Predict formats with the model that :func:`train_format_model` saved in ``model_dir``."""
    return formats.predict_formats(
        format_model_table(play.sparkSession, model_dir).read(), play
    )


def evaluate_recommendations(play: DataFrame, output_dir: str) -> DataFrame:
    """Save hit rates for the recommender and a popularity baseline, and return the recommendations."""
    recommendations, metrics = recommendation.recommend_songs(play)
    _report_metrics(play.sparkSession, output_dir, metrics)
    return recommendations


def evaluate_forecast(play: DataFrame, output_dir: str) -> DataFrame:
    """Save error metrics for the forecast and its two baselines, and return the forecasts."""
    forecasts = forecast.forecast_song_airplay(play)
    _report_metrics(play.sparkSession, output_dir, forecast.forecast_metrics(forecasts))
    return forecasts
