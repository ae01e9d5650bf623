"""Brute-force reference implementations of the rules, written for clarity rather than speed."""

from __future__ import annotations

from collections import Counter

from cardsieve.rules import FREQUENCY, LIMIT, DEFAULT_THRESHOLDS, TRAVEL, Thresholds
from tests.support import Txn, great_circle_km


def in_order(rows: list[Txn]) -> list[Txn]:
    return sorted(rows, key=lambda row: (row.ts, row.txn_id))


def age_s(older: Txn, newer: Txn) -> float:
    return (newer.ts - older.ts).total_seconds()


def speed(origin: Txn, row: Txn) -> float:
    distance_km = great_circle_km(
        (origin.latitude, origin.longitude), (row.latitude, row.longitude)
    )
    return distance_km * 3600 / max(age_s(origin, row), 1)


def find_high_speed_txns(
    rows: list[Txn], thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> list[Txn]:
    last_by_user, flagged = {}, []
    for row in in_order(rows):
        if (
            row.user_id in last_by_user
            and speed(last_by_user[row.user_id], row) > thresholds.max_kmh
        ):
            flagged.append(row)
        last_by_user[row.user_id] = row
    return flagged


def find_high_frequency_txns(
    rows: list[Txn], thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> list[Txn]:
    def window_key(row: Txn) -> tuple:
        return row.user_id, row.ts.timestamp() // thresholds.window_s

    window_counts = Counter(map(window_key, rows))
    return [
        row for row in rows if window_counts[window_key(row)] > thresholds.max_count
    ]


def find_limit_breaches(
    rows: list[Txn], thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> list[tuple[int, int]]:
    """Return a (trigger ID, member ID) pair for each transaction in each limit breach."""
    sorted_rows, pairs = in_order(rows), []
    for position, trigger in enumerate(sorted_rows):
        members = [
            (trigger.txn_id, row.txn_id)
            for row in sorted_rows[: position + 1]
            if row.card_id == trigger.card_id
            and row.value > trigger.card_limit
            and age_s(row, trigger) < thresholds.lookback_s
        ]
        if len(members) >= thresholds.min_count:
            pairs += members
    return pairs


def cascade(
    rows: list[Txn], thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> list[tuple[int, int]]:
    return find_limit_breaches(
        find_high_frequency_txns(find_high_speed_txns(rows, thresholds), thresholds),
        thresholds,
    )


def all_alerts(
    rows: list[Txn], thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> list[tuple[int, str]]:
    return [
        *((row.txn_id, TRAVEL.label) for row in find_high_speed_txns(rows, thresholds)),
        *(
            (row.txn_id, FREQUENCY.label)
            for row in find_high_frequency_txns(rows, thresholds)
        ),
        *{
            (member_id, LIMIT.label)
            for _, member_id in find_limit_breaches(rows, thresholds)
        },
    ]


def find_untrusted_txns(
    rows: list[Txn], thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> list[tuple]:
    last_trusted_by_user, flagged = {}, []
    for row in in_order(rows):
        origin = last_trusted_by_user.get(row.user_id, row)
        if speed(origin, row) > thresholds.max_kmh:
            flagged.append((row.txn_id, row.user_id, origin.txn_id, speed(origin, row)))
        else:
            last_trusted_by_user[row.user_id] = row
    return flagged
