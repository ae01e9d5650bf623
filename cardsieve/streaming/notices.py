"""Throttle alerts to one notification per user per cooldown period."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from cardsieve.functions.clock import MICROS_PER_SECOND
from cardsieve.streaming.user_state import UserStateProcessor, user_block_key
from cardsieve.streaming.windows import EVENT_TIME_OFFSET_S, WindowSpan

COOLDOWN_S = 600

_DETAIL_COLUMNS = ("arrived_us", "msg_id", "card_id", "anomaly")
_NOTICE_SCHEMA = (
    "user_id BIGINT, arrived_us BIGINT, msg_id BIGINT, card_id BIGINT, anomaly STRING"
)


def _apply_cooldown(alerts: pd.DataFrame, cooldown_us: int) -> pd.DataFrame:
    """Keep each user's first alert, then each one at least ``cooldown_us`` after the last kept."""
    alerts = alerts.sort_values("arrived_us", ignore_index=True)
    arrivals = alerts[["user_id", "arrived_us"]]
    successors = pd.merge_asof(
        arrivals.assign(arrived_us=arrivals["arrived_us"] + cooldown_us),
        arrivals.reset_index(),
        on="arrived_us",
        by="user_id",
        direction="forward",
    )
    next_idx = np.append(successors["index"].fillna(len(alerts)), len(alerts)).astype(
        int
    )
    should_notify = np.append(~alerts["user_id"].duplicated(), True)
    # Use pointer doubling to traverse all users' successor chains at once.
    while not should_notify[next_idx[should_notify]].all():
        should_notify[next_idx[should_notify]] = True
        next_idx = next_idx[next_idx]
    return alerts[should_notify[:-1]]


class AlertThrottleProcessor(UserStateProcessor):
    """Stateful processor that throttles alerts and evicts users when their cooldown expires."""

    COLUMNS = {"user_id": "BIGINT", "quiet_until_us": "BIGINT"}

    def __init__(self, cooldown_s: int) -> None:
        self.quiet_us = cooldown_s * MICROS_PER_SECOND

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        grouped_alerts = pd.concat(rows)
        cooldowns = self.recall()
        user_ids = grouped_alerts["user_id"].to_numpy().repeat(grouped_alerts["alerts"])
        details = {
            name: np.concatenate(grouped_alerts[name].to_numpy())
            for name in _DETAIL_COLUMNS
        }
        alerts = pd.DataFrame({"user_id": user_ids, **details})
        joined = alerts.reset_index().merge(cooldowns, on="user_id")
        suppressed_idx = joined["index"][
            joined["arrived_us"] < joined["quiet_until_us"]
        ]
        if len(suppressed_idx) == len(alerts):
            return
        notifications = _apply_cooldown(alerts.drop(suppressed_idx), self.quiet_us)
        new_cooldowns = notifications.assign(
            quiet_until_us=notifications["arrived_us"] + self.quiet_us
        )
        cooldowns = pd.concat(
            [cooldowns, new_cooldowns[cooldowns.columns]]
        ).drop_duplicates("user_id", keep="last")
        self._remember_while_quiet(cooldowns, timerValues)
        yield notifications

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        self._remember_while_quiet(self.recall(), timerValues)
        return iter([])

    def _remember_while_quiet(
        self, cooldowns: pd.DataFrame, timer_values: TimerValues
    ) -> None:
        # Alerts come in one-second windows, so all before the watermark's second are processed.
        expiry_s = (
            -(-cooldowns["quiet_until_us"] // MICROS_PER_SECOND) + EVENT_TIME_OFFSET_S
        )
        is_active = expiry_s > timer_values.getCurrentWatermarkInMs() // 1_000
        self.remember(cooldowns[is_active])
        if is_active.any():
            self.handle.registerTimer(int(expiry_s[is_active].min()) * 1_000)


def throttle_alerts(alerts: DataFrame, cooldown_s: int = COOLDOWN_S) -> DataFrame:
    """Return alerts that arrive at least ``cooldown_s`` after the user's previous notification.

    Suppressed alerts do not extend the cooldown. Only a user's first alert per timestamp is
    eligible. These are pre-aggregated in parallel into one array per user and second, so the
    timestamp resolution bounds the array size.

    Args:
        alerts: A stream from ``intake.decode_alerts_by_arrival_time``.
    """
    first_alert = F.min(F.when(F.col("msg_id").isNotNull(), F.struct(*_DETAIL_COLUMNS)))
    grouped_alerts = (
        alerts.withColumn("arrived_us", F.unix_micros("arrived_at"))
        .groupBy(WindowSpan(window_s=1).grouping(), "user_id", "arrived_us")
        .agg(first_alert.alias("alert"))
        .where(F.col("alert").isNotNull())
        .groupBy("window", "user_id")
        .agg(F.collect_list("alert").alias("bundle"), F.count("*").alias("alerts"))
        .select(
            user_block_key(),
            "user_id",
            "alerts",
            *(f"bundle.{name}" for name in _DETAIL_COLUMNS),
        )
    )
    return (
        grouped_alerts.groupBy("block")
        .transformWithStateInPandas(
            AlertThrottleProcessor(cooldown_s),
            _NOTICE_SCHEMA,
            "Append",
            timeMode="EventTime",
        )
        .withColumn("arrived_at", F.timestamp_micros("arrived_us"))
        .select("msg_id", "user_id", "card_id", "anomaly", "arrived_at")
    )
