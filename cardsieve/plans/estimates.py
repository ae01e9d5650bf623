"""Approximate feed statistics: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.jobs.history import store_over_limit_sketches
from cardsieve.operators import sketches
from cardsieve.plans.inputs import archive, read_valid_transactions
from cardsieve.session import new_work_dir


def approx_active_keys_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active cards and users per hour."""
    return sketches.estimate_hourly_active_keys(
        read_valid_transactions(spark, data_dir)
    )


def approx_over_limit_cards_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct over-limit cards per day and trailing week from stored daily sketches."""
    sketch_table = store_over_limit_sketches(
        archive(spark, data_dir), new_work_dir(spark, "sketches")
    )
    return sketches.estimate_trailing_week_cards(sketch_table.read())


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of speed between transactions, for tuning the speed limit."""
    return sketches.estimate_daily_speed_quantiles(
        read_valid_transactions(spark, data_dir)
    )


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly quantiles of the feed's arrival lag."""
    return sketches.estimate_hourly_arrival_lag_quantiles(
        read_valid_transactions(spark, data_dir)
    )


def approx_heavy_users_and_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and cards that each account for at least 1% of raw rows."""
    return sketches.find_heavy_hitters(archive(spark, data_dir))
