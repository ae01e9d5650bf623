"""Alert table maintenance: backfills, late-data corrections and deduplication."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.clock import (
    SECONDS_PER_DAY,
    day_number,
    epoch_seconds,
    utc_date,
)
from cardsieve.functions.columns import holds, isin_ids
from cardsieve.operators.casework import deduplicate_alerts
from cardsieve.operators.cleaning import MAX_DELAY_S, untimely_reason, filter_valid_rows
from cardsieve.operators.detection import detect_all
from cardsieve.operators.merges import DELETED, INSERTED, KEPT, diff_rows
from cardsieve.operators.skew import prepare_for_skewed_join
from cardsieve.rules import LIMIT, DEFAULT_THRESHOLDS, Thresholds
from cardsieve.schema import ALERT_FIELDS
from cardsieve.session import checkpoint_reliably, materialize_as_parquet
from cardsieve.sources.tables import DailyTable
from cardsieve.sources.wire import accepted_alerts, decode_alerts

_ALERT_KEY = ("txn_id", "anomaly")
_ALERT_TABLE_SCHEMA = "txn_id BIGINT, anomaly STRING, card_id BIGINT, user_id BIGINT, ts TIMESTAMP, txn_date DATE"


def open_alert_table(spark: SparkSession, path: str) -> DailyTable:
    """Open the alert table, which has one row per payment and triggered rule."""
    return DailyTable(spark, path, _ALERT_TABLE_SCHEMA)


def _build_alerts(archive: DataFrame, thresholds: Thresholds) -> DataFrame:
    alerts = detect_all(filter_valid_rows(archive), thresholds)
    return alerts.select(
        *_ALERT_KEY, "card_id", "user_id", "ts", utc_date("ts").alias("txn_date")
    )


def _txn_date_filter(epoch_days: Iterable[int]) -> Column:
    return isin_ids("unix_date(txn_date)", set(epoch_days))


def _filter_relevant_rows(
    archive: DataFrame, days: Collection[date], thresholds: Thresholds
) -> DataFrame:
    """Filter the archive to rows that can affect alerts on ``days``."""
    epoch_days = [day_number(day) for day in days]
    before_s = thresholds.reach_s
    after_s = SECONDS_PER_DAY + thresholds.burst_reach_s
    offsets = range(
        -math.ceil(before_s / SECONDS_PER_DAY), math.ceil(after_s / SECONDS_PER_DAY)
    )
    # The range is pushed down to the scan. The date filter drops the gaps between distant days.
    bounds_s = (
        min(epoch_days, default=0) * SECONDS_PER_DAY - before_s,
        max(epoch_days, default=0) * SECONDS_PER_DAY + after_s,
    )
    return (
        archive.filter(
            F.col("ts").between(*(F.timestamp_seconds(F.lit(s)) for s in bounds_s))
        )
        .withColumn("txn_date", utc_date("ts"))
        .filter(
            _txn_date_filter(day + offset for day in epoch_days for offset in offsets)
        )
    )


def compute_alerts_for_days(
    archive: DataFrame,
    days: Collection[date],
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute the same alerts for ``days`` as a full-archive run, using only the relevant rows."""
    alerts = _build_alerts(_filter_relevant_rows(archive, days, thresholds), thresholds)
    return alerts.filter(_txn_date_filter(map(day_number, days)))


def backfill_alerts(
    archive: DataFrame,
    table: DailyTable,
    first_day: date,
    last_day: date,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Overwrite the alerts from ``first_day`` through ``last_day`` and return the new ones."""
    if last_day < first_day:
        raise ValueError(f"the last day, {last_day}, is before the first, {first_day}")
    days = {first_day + timedelta(n) for n in range((last_day - first_day).days + 1)}
    table.replace_days(compute_alerts_for_days(archive, days, thresholds), days)
    return table.read(days)


def load_timely_alerts(
    archive: DataFrame,
    table: DailyTable,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    max_delay_s: int = MAX_DELAY_S,
) -> None:
    """Write alerts for on-time rows only, matching the streaming detector's output."""
    table.replace_days(
        _build_alerts(archive.filter(untimely_reason(max_delay_s).isNull()), thresholds)
    )


def merge_late_rows(
    archive: DataFrame,
    table: DailyTable,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    max_delay_s: int = MAX_DELAY_S,
) -> DataFrame:
    """Correct the stored alerts to account for the archive's untimely rows.

    An untimely row can add alerts, or remove one by falling between two payments that looked too
    far apart. Only the affected users, cards and days are recomputed. Returns every alert from
    before or after the correction, with its ``merge_action``.
    """
    start_date, end_date = (
        utc_date(F.timestamp_seconds(epoch_seconds("ts") + offset_s))
        for offset_s in (-thresholds.burst_reach_s, thresholds.reach_s)
    )
    untimely_df = filter_valid_rows(archive).filter(
        untimely_reason(max_delay_s).isNotNull()
    )
    affected_dates = untimely_df.select(
        F.explode(F.sequence(start_date, end_date)).alias("txn_date")
    )
    days = table.days_of(
        affected_dates.filter(F.year("txn_date").between(date.min.year, date.max.year))
    )
    users, cards = (
        prepare_for_skewed_join(untimely_df.select(key).distinct())
        for key in ("user_id", "card_id")
    )

    def add_affected_flags(df: DataFrame) -> DataFrame:
        return df.join(users.withColumn("_user", F.lit(True)), "user_id", "left").join(
            cards.withColumn("_card", F.lit(True)), "card_id", "left"
        )

    # The limit rule depends on all of a card's payments, and the others on all of a user's.
    is_affected = F.when(F.col("anomaly") == LIMIT.label, F.col("_card")).otherwise(
        F.col("_user")
    )
    in_scope = holds(is_affected) & _txn_date_filter(map(day_number, days))
    affected_df = add_affected_flags(
        _filter_relevant_rows(archive, days, thresholds)
    ).filter("_user OR _card")
    affected_df = materialize_as_parquet(affected_df.select(*archive.columns))
    stored_df, recomputed_df = map(
        add_affected_flags,
        (table.read(), compute_alerts_for_days(affected_df, days, thresholds)),
    )
    old_alerts, new_alerts, unaffected_alerts = (
        df.select(*table.schema.names)
        for df in (
            stored_df.filter(in_scope),
            recomputed_df.filter(in_scope),
            stored_df.filter(~in_scope),
        )
    )
    changes = checkpoint_reliably(diff_rows(old_alerts, new_alerts, _ALERT_KEY))
    action = F.col("merge_action")
    table.merge(
        changes.filter(action == INSERTED),
        _ALERT_KEY,
        changes.filter(action == DELETED),
    )
    return changes.unionByName(
        unaffected_alerts.withColumn("merge_action", F.lit(KEPT))
    )


def merge_deduplicated_alerts(
    messages: DataFrame, target: str, ledger: str
) -> DailyTable:
    """Merge alert messages into a deduplicated table, with each alert's count in ``copies``.

    The ``ledger`` table tracks processed messages, so loads can safely repeat or overlap.
    """
    spark = messages.sparkSession
    txn_date = utc_date("ts")
    incoming_df = checkpoint_reliably(
        accepted_alerts(decode_alerts(messages)).withColumn("txn_date", txn_date)
    )
    ledger_table = DailyTable(spark, ledger, incoming_df.schema)
    ledger_table.merge(incoming_df, key=["msg_id"])
    alerts = deduplicate_alerts(
        ledger_table.read(ledger_table.days_of(incoming_df))
    ).withColumn("txn_date", txn_date)
    table = DailyTable(spark, target, alerts.schema)
    table.merge(alerts, key=ALERT_FIELDS)
    return table
