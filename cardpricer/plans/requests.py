"""Jobs over name requests and logged valuations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import evaluation, lookups
from ..sources.tables import read_card_dump, read_table
from .catalog import gold_candidates, latest_printings, price_history


def lookup_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.lookup_by_name(read_table(spark, folder, "name_lookups"), read_card_dump(spark, folder))


def lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.lookup_misses(read_table(spark, folder, "name_lookups"), read_card_dump(spark, folder))


def lookup_hit_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.hit_rate_daily(read_table(spark, folder, "name_lookups"), read_card_dump(spark, folder))


def lookup_with_latest_price(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.prices_at_request(
        read_table(spark, folder, "name_lookups"),
        read_card_dump(spark, folder),
        gold_candidates(spark, folder),
    )


def top_requested_names_approx(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.top_requested_names(read_table(spark, folder, "name_lookups"))


def _valuations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "valuations")


def model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.model_metrics(_valuations(spark, folder))


def leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.leaderboard(model_metrics(spark, folder))


def epoch_history(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.epoch_history(_valuations(spark, folder))


def best_checkpoint_epoch(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.best_checkpoint_epoch(epoch_history(spark, folder))


def top_k_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.top_k_overlap(_valuations(spark, folder), 100)


def ablation_delta(spark: SparkSession, folder: str) -> DataFrame:
    history = epoch_history(spark, folder)
    return evaluation.ablation_delta(
        model_metrics(spark, folder), history, evaluation.best_checkpoint_epoch(history)
    )


def error_by_rarity(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.error_by_rarity(_valuations(spark, folder), latest_printings(spark, folder, "id", "rarity"))


def weekly_error_trend(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.weekly_error_trend(_valuations(spark, folder))


def prediction_sanity_report(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.prediction_sanity(_valuations(spark, folder), read_card_dump(spark, folder))


def price_forecast_eval(spark: SparkSession, folder: str) -> DataFrame:
    """Logged estimates against the price at the next dump after scoring."""
    return evaluation.forecast_errors(_valuations(spark, folder), price_history(spark, folder))
